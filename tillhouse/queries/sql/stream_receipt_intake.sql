SELECT branch_key, timezone('UTC', date_trunc('hour', timezone('UTC', sale_date))) AS hour_start,
    count(*) AS receipts, count(*) FILTER (customer_id IS NULL) AS without_customer,
    count(*) FILTER (delay > 10 * 60e6) AS delayed
FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(sale_date) AS delay FROM till_receipt)
WHERE abs(delay) <= 24 * 3600e6
GROUP BY ALL
