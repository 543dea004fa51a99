SELECT row_id, coalesce(earlier, later) AS filled_at,
    CASE WHEN observed_at IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
        WHEN later IS NOT NULL THEN 'later' END AS filled_from
FROM (
    SELECT row_id, observed_at,
        last_value(observed_at IGNORE NULLS) OVER (ORDER BY row_id) AS earlier,
        last_value(observed_at IGNORE NULLS) OVER (ORDER BY row_id DESC) AS later
    FROM station_readings
)
