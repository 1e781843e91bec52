SELECT week_key, branch_key, product_uid, sum(quantity)::BIGINT AS total_quantity,
    sum(line_total)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT sale_uid) AS sales_count,
    CASE WHEN refreshed THEN now ELSE built END AS last_update
FROM (
    SELECT *, week_key BETWEEN 202451 AND 202503 AS refreshed,
        TIMESTAMPTZ '2025-01-06 00:00:00+00' AS built
    FROM facts, run
)
WHERE refreshed OR modified_date < built
GROUP BY ALL
