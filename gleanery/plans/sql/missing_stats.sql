WITH described AS (
    SELECT column_name, column_type, row_number() OVER () AS position FROM (DESCRIBE station_readings)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM station_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), counts AS (
    SELECT column_name, position, count(row_id) AS row_count,
        count(row_id) FILTER (cell IS NULL OR (column_type = 'DOUBLE' AND cell LIKE '%nan')) AS null_count
    FROM described LEFT JOIN cells USING (column_name)
    WHERE column_name <> 'row_id'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY null_count DESC, position) AS place FROM counts
)
SELECT column_name, null_count, null_count / greatest(row_count, 1) AS null_ratio,
    CASE WHEN null_count > 0 AND place <= 5 THEN place::INT END AS top_rank
FROM ranked
