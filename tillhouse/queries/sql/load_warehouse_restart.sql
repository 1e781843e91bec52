SELECT branch_key, count(sale_item_uid) AS fact_count, count(DISTINCT sale_uid) AS sales_count,
    count(DISTINCT customer_uid) AS customer_count, count(DISTINCT product_uid) AS product_count,
    coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS revenue, 0::BIGINT AS orphan_facts
FROM registry LEFT JOIN facts USING (branch_key)
GROUP BY branch_key
