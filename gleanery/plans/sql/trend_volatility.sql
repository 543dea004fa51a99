WITH daily AS (
    FROM station_readings UNPIVOT (x FOR column_name IN (temperature, humidity, wind_speed))
    SELECT column_name, observed_at::DATE AS day, avg(x) AS mean
    WHERE observed_at IS NOT NULL AND NOT isnan(x)
    GROUP BY ALL
)
SELECT column_name, count(mean) AS day_count, stddev_samp(mean) AS volatility,
    row_number() OVER (ORDER BY volatility DESC NULLS LAST, position)::INT AS rank,
    (SELECT min(observed_at)::DATE FROM station_readings) AS first_day,
    (SELECT max(observed_at)::DATE FROM station_readings) AS last_day
FROM (VALUES (1, 'temperature'), (2, 'humidity'), (3, 'wind_speed')) AS measures (position, column_name)
LEFT JOIN daily USING (column_name)
GROUP BY column_name, position
