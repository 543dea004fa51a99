FROM heart_exams UNPIVOT (category FOR column_name IN (chestpaintype, st_slope))
SELECT column_name, category, count(*) AS row_count, avg(heartdisease) AS rate,
    row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, category)::INT AS rank
WHERE heartdisease IS NOT NULL
GROUP BY column_name, category
