WITH labels (target, label) AS (
    SELECT 'churn', churn::VARCHAR FROM subscribers
    UNION ALL SELECT 'heartdisease', heartdisease::VARCHAR FROM heart_exams
    UNION ALL SELECT 'sky', sky FROM station_readings
), shares AS (
    SELECT target, label, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY target) AS share
    FROM labels WHERE label IS NOT NULL GROUP BY target, label
)
SELECT *, min(share) OVER (PARTITION BY target) AS minority_share, minority_share < 0.35 AS is_imbalanced
FROM shares
