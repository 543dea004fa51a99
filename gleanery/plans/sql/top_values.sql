WITH cells (column_name, value) AS (
    SELECT 'sky', sky FROM station_readings
    UNION ALL SELECT 'region_name', coalesce(region_name, 'missing') FROM station_readings
    UNION ALL SELECT 'station_code', coalesce(station_code, 'missing') FROM station_readings
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)::INT AS rank,
    value, count(*) AS row_count
FROM cells GROUP BY column_name, value
QUALIFY rank <= if(column_name = 'sky', 20, 12)
