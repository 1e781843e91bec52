SELECT week_key, sold.branch_key,
    row_number() OVER (week ORDER BY revenue DESC, product_uid)::INT AS position,
    product_uid, product_name, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER week, 0) AS revenue_share
FROM (
    SELECT week_key, branch_key, product_uid, sum(line_total)::DECIMAL(18, 2) AS revenue
    FROM facts GROUP BY ALL
) sold
JOIN dim_product USING (product_uid)
WINDOW week AS (PARTITION BY week_key, sold.branch_key)
QUALIFY position <= 10
