SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) - 1 AS removed
FROM (
    SELECT * REPLACE (
        if(isnan(temperature), NULL, temperature) AS temperature, if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
        if(isnan(precipitation), NULL, precipitation) AS precipitation, if(isnan(pressure), NULL, pressure) AS pressure,
        if(isnan(snow_depth), NULL, snow_depth) AS snow_depth, if(isnan(dust_value), NULL, dust_value) AS dust_value)
    FROM station_readings
)
GROUP BY ALL
