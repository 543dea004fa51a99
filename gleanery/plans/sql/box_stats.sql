WITH cells AS (
    FROM heart_exams UNPIVOT (x FOR column_name IN (age, maxhr, oldpeak, cholesterol))
    SELECT column_name, heartdisease, x
    WHERE heartdisease IS NOT NULL AND NOT isnan(x) AND NOT (column_name = 'cholesterol' AND x = 0)
), boxes AS (
    SELECT column_name, heartdisease, count(*) AS value_count,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY ALL
), judged AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN cells USING (column_name, heartdisease)
)
SELECT * EXCLUDE (x, inside),
    min(x) FILTER (inside) AS low_whisker, max(x) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
FROM judged GROUP BY ALL
