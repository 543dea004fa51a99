SELECT *, temperature IS NOT NULL AND row_number() OVER (ORDER BY temperature DESC NULLS LAST, day_of_week) = 1 AS is_peak
FROM (
    SELECT day_of_week, avg(if(isnan(temperature), NULL, temperature)) AS temperature, avg(humidity) AS humidity,
        avg(if(isnan(wind_speed), NULL, wind_speed)) AS wind_speed
    FROM station_readings WHERE day_of_week IS NOT NULL GROUP BY day_of_week
)
