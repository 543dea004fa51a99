WITH measures AS (
    SELECT ['temperature', 'humidity', 'wind_speed', 'precipitation', 'pressure', 'snow_depth', 'visibility',
        'cloud_cover'][no] AS name, no
    FROM generate_series(1, 8) AS numbers (no)
), vectors AS (
    SELECT list_transform([temperature, humidity, wind_speed, precipitation, pressure, snow_depth],
            lambda x: if(isnan(x), NULL, x))
        || list_transform([visibility, cloud_cover], lambda cell: TRY_CAST(regexp_extract(
            translate(regexp_replace(cell, '\[[^\]]*\]', '', 'g'), '−,%', '-'),
            '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)) AS v
    FROM station_readings
), pairs AS (
    SELECT a.no AS i, b.no AS j, a.name AS column_a, b.name AS column_b, count(v) AS pair_count,
        CASE WHEN min(v[a.no]) < max(v[a.no]) AND min(v[b.no]) < max(v[b.no]) THEN corr(v[a.no], v[b.no]) END AS r
    FROM measures AS a JOIN measures AS b ON true LEFT JOIN vectors ON v[a.no] + v[b.no] IS NOT NULL
    GROUP BY i, j, column_a, column_b
)
SELECT column_a, column_b, pair_count, r,
    i < j AND r IS NOT NULL AND row_number() OVER (ORDER BY i >= j, abs(r) DESC NULLS LAST, i, j) = 1 AS is_strongest
FROM pairs
