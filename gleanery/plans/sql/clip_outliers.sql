WITH cells AS (
    FROM subscribers UNPIVOT INCLUDE NULLS (
        cell FOR name IN (monthly_charge, customer_support_calls, contract_length, data_usage))
    SELECT row_id, name, if(isnan(cell), NULL, cell) AS x
), spreads AS (
    SELECT name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM cells GROUP BY name
), clipped AS (
    SELECT row_id, name, x,
        CASE WHEN q3 > q1 AND x IS NOT NULL THEN least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))
            ELSE x END AS y
    FROM cells JOIN spreads USING (name)
)
SELECT row_id,
    max(y) FILTER (name = 'monthly_charge') AS monthly_charge,
    max(y) FILTER (name = 'customer_support_calls') AS customer_support_calls,
    max(y) FILTER (name = 'contract_length') AS contract_length,
    max(y) FILTER (name = 'data_usage') AS data_usage,
    (count(*) FILTER (x <> y))::INT AS clipped_cells
FROM clipped
GROUP BY row_id
