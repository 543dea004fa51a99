SELECT row_id,
    dense_rank() OVER (ORDER BY firsts.station_code) - 1 AS station_code,
    dense_rank() OVER (ORDER BY firsts.region_name) - 1 AS region_name,
    dense_rank() OVER (ORDER BY firsts.remark) - 1 AS remark,
    dense_rank() OVER (ORDER BY firsts.sky) - 1 AS sky
FROM (
    SELECT row_id,
        min(row_id) OVER (PARTITION BY coalesce(station_code, 'missing')) AS station_code,
        min(row_id) OVER (PARTITION BY coalesce(region_name, 'missing')) AS region_name,
        min(row_id) OVER (PARTITION BY coalesce(remark, 'missing')) AS remark,
        min(row_id) OVER (PARTITION BY coalesce(sky, 'missing')) AS sky
    FROM station_readings
) AS firsts
