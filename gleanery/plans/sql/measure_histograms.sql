WITH cells AS (
    FROM station_readings UNPIVOT (x FOR column_name IN (dust_value, temperature, humidity, wind_speed, precipitation))
    SELECT column_name, x WHERE NOT isnan(x)
), spans AS (
    SELECT column_name, if(column_name = 'dust_value', 20, 18) AS bins,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, least(bins, 1 + floor(bins * (x - low) / (high - low)))::INT AS bin, count(*) AS n
    FROM cells JOIN spans USING (column_name) GROUP BY ALL
)
SELECT column_name, bin, low + (high - low) * (bin - 1) / bins AS bin_low, low + (high - low) * bin / bins AS bin_high,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM spans) LEFT JOIN counts USING (column_name, bin)
