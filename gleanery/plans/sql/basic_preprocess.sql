WITH firsts AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id)
    -- DuckDB may answer isnan from Parquet statistics, which leave NaN out.
    FROM (SELECT * REPLACE (nullif(oldpeak::VARCHAR, 'nan')::DOUBLE AS oldpeak) FROM heart_exams)
    GROUP BY ALL
), measured AS (
    SELECT * REPLACE (nullif(restingbp, 0) AS restingbp, nullif(cholesterol, 0) AS cholesterol) FROM firsts
)
SELECT row_id,
    coalesce(age, median(age) OVER ()) AS age,
    regexp_replace(coalesce(sex, 'missing'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS sex,
    regexp_replace(coalesce(chestpaintype, 'missing'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS chestpaintype,
    coalesce(restingbp, median(restingbp) OVER ()) AS restingbp,
    coalesce(cholesterol, median(cholesterol) OVER ()) AS cholesterol,
    coalesce(fastingbs, median(fastingbs) OVER ()) AS fastingbs,
    regexp_replace(coalesce(restingecg, 'missing'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS restingecg,
    coalesce(maxhr, median(maxhr) OVER ()) AS maxhr,
    regexp_replace(coalesce(exerciseangina, 'missing'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS exerciseangina,
    coalesce(oldpeak, median(oldpeak) OVER ()) AS oldpeak,
    regexp_replace(coalesce(st_slope, 'missing'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS st_slope,
    coalesce(heartdisease, median(heartdisease) OVER ()) AS heartdisease
FROM measured
