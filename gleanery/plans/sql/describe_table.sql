WITH numbers AS (
    FROM station_readings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        day_of_week, temperature, humidity, wind_speed, precipitation, pressure, snow_depth, dust_value))
    SELECT column_name, if(isnan(cell), NULL, cell) AS x
), texts AS (
    FROM station_readings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        report_no, station_code, region_name, visibility, cloud_cover, ground_temp, inspected_on, unit_system, remark, sky))
    SELECT column_name, cell, count(cell) AS n
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS value_count, nullif(count(cell), 0) AS distinct_count,
    first(cell ORDER BY n DESC, cell) AS top_value, nullif(max(n), 0) AS top_count
FROM texts GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM numbers GROUP BY column_name
UNION ALL BY NAME
SELECT 'observed_at' AS column_name, count(observed_at) AS value_count,
    min(observed_at) AS earliest, max(observed_at) AS latest
FROM station_readings
