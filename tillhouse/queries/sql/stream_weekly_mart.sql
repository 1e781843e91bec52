SELECT week_key, branch_key, product_uid, sum(quantity)::BIGINT AS total_quantity,
    sum(line_total)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT sale_uid) AS sales_count
FROM streamed_facts
GROUP BY ALL
