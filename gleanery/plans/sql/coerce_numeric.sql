WITH cells AS (
    FROM station_readings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        report_no, station_code, region_name, visibility, cloud_cover, ground_temp, inspected_on, unit_system, remark, sky))
    SELECT row_id, column_name, translate(regexp_replace(cell, '\[[^\]]*\]', '', 'g'), '−,%', '-') AS cleaned
), parsed AS (
    SELECT row_id, column_name,
        TRY_CAST(regexp_extract(cleaned, '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1) AS DOUBLE)
            AS number_value
    FROM cells
)
SELECT * FROM parsed
QUALIFY count(number_value) OVER (PARTITION BY column_name) * 10 >= count(*) OVER (PARTITION BY column_name) * 6
