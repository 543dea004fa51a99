SELECT sky, count(*) AS row_count, avg(if(isnan(temperature), NULL, temperature)) AS temperature, avg(humidity) AS humidity,
    avg(if(isnan(wind_speed), NULL, wind_speed)) AS wind_speed
FROM station_readings WHERE sky IS NOT NULL GROUP BY sky
QUALIFY count(*) OVER () <= 12
