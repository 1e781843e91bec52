SELECT branch_key, weekday,
    CASE WHEN size > 15 THEN '16+' WHEN size > 7 THEN '8-15' WHEN size > 3 THEN '4-7' ELSE '1-3' END
        AS size_band,
    count(*) AS baskets, sum(amount)::DECIMAL(18, 2) AS revenue,
    median(amount::DECIMAL(38, 3))::DOUBLE AS median_value
FROM (
    SELECT branch_key, count(DISTINCT product_uid) AS size, sum(line_total) AS amount,
        isodow(min(sale_day))::INT AS weekday
    FROM facts GROUP BY branch_key, sale_uid
)
GROUP BY ALL
