SELECT branch_key, product_uid, position, revenue, cumulative_revenue,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * total THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS position,
        sum(revenue) OVER best::DECIMAL(18, 2) AS cumulative_revenue,
        sum(revenue) OVER (PARTITION BY branch_key) AS total
    FROM (
        SELECT branch_key, product_uid, sum(line_total)::DECIMAL(18, 2) AS revenue
        FROM facts GROUP BY ALL
    )
    WINDOW best AS (PARTITION BY branch_key ORDER BY revenue DESC, product_uid)
)
