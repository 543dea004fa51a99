WITH cells AS (
    FROM station_readings UNPIVOT (x FOR column_name IN (temperature, humidity, wind_speed, precipitation))
    SELECT column_name, x WHERE NOT isnan(x)
), fences AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM cells GROUP BY column_name HAVING q3 > q1
)
SELECT column_name, low_fence, high_fence, count(*) FILTER (x < low_fence OR x > high_fence) AS outliers
FROM cells JOIN fences USING (column_name) GROUP BY ALL
