SELECT week_key, branch_key, product_uid,
    row_number() OVER (ORDER BY week_key, branch_key, product_key) AS weekly_sale_key, product_key,
    sum(quantity)::BIGINT AS total_quantity, sum(line_total)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT sale_uid) AS sales_count, now AS last_update
FROM keyed_facts, run
GROUP BY week_key, branch_key, product_uid, product_key, now
