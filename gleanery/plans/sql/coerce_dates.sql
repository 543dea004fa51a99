WITH cells AS (
    FROM station_readings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        report_no, station_code, region_name, visibility, cloud_cover, ground_temp, inspected_on, unit_system, remark, sky))
    SELECT row_id, column_name, regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text
), still_text AS (
    SELECT * FROM cells
    QUALIFY count(*) FILTER (regexp_full_match(
        translate(regexp_replace(text, '\[[^\]]*\]', '', 'g'), '−,%', '-'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*'
    )) OVER (PARTITION BY column_name) * 10 < count(*) OVER (PARTITION BY column_name) * 6
), layouts (layout, shape) AS (
    VALUES ('yyyy-MM-dd', '9999-99-99'),
        ('yyyy-MM-dd HH:mm:ss', '9999-99-99 99:99:99'),
        ('yyyy-MM-ddTHH:mm:ss', '9999-99-99T99:99:99'),
        ('yyyy/MM/dd', '9999/99/99'),
        ('yyyy.MM.dd', '9999.99.99'),
        ('MM/dd/yyyy', '99/99/9999'),
        ('yyyyMMdd', '99999999')
), parsed AS (
    SELECT row_id, column_name, layout, try_strptime(text, [
        '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d', '%Y.%m.%d', '%m/%d/%Y', '%Y%m%d']) AS moment
    FROM still_text LEFT JOIN layouts ON shape = regexp_replace(text, '\d', '9', 'g')
), best AS (
    SELECT column_name, layout FROM parsed WHERE layout IS NOT NULL
    GROUP BY column_name, layout
    HAVING count(moment) * 10 >= (SELECT count(*) FROM station_readings) * 6
)
SELECT row_id, column_name, best.layout, CASE WHEN parsed.layout = best.layout THEN moment END AS time_value
FROM parsed JOIN best USING (column_name)
