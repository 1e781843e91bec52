SELECT branch_key, customer_id, min(sale_date) AS visit_start, max(sale_date) AS visit_end,
    count(*) AS sales_count
FROM (
    SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER bought AS visit
    FROM (
        SELECT *, epoch_us(sale_date) - lag(epoch_us(sale_date))
            OVER (PARTITION BY branch_key, customer_id ORDER BY sale_date) AS pause
        FROM sales
    )
    WINDOW bought AS (PARTITION BY branch_key, customer_id ORDER BY sale_date)
)
GROUP BY branch_key, customer_id, visit
