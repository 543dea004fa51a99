WITH described AS (
    SELECT column_name, column_type, row_number() OVER () AS position FROM (DESCRIBE station_readings)
), cells AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, observed_at, day_of_week))::VARCHAR FROM station_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    SELECT row_id, column_name, TRY_CAST(regexp_extract(
        translate(regexp_replace(cell, '\[[^\]]*\]', '', 'g'), '−,%', '-'),
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE) AS x
), measures AS (
    SELECT * FROM cells JOIN described USING (column_name)
    QUALIFY x IS NOT NULL AND (column_type <> 'VARCHAR'
        OR count(x) OVER (PARTITION BY column_name) * 10 >= count(*) OVER (PARTITION BY column_name) * 6)
), found AS (
    SELECT column_name, position, count(*) AS pair_count, corr(x, dust_value) AS r
    FROM measures JOIN station_readings USING (row_id)
    WHERE column_name <> 'dust_value' AND NOT isnan(dust_value)
    GROUP BY column_name, position
    HAVING min(x) < max(x) AND min(dust_value) < max(dust_value)
)
SELECT row_number() OVER (ORDER BY abs(r) DESC, position)::INT AS rank, column_name, pair_count, r
FROM found
QUALIFY rank <= 8
