SELECT coalesce(category_uid, 'none') AS category_uid, sale_month,
    sum(line_total)::DECIMAL(18, 2) AS full_revenue,
    sum(line_total::DOUBLE / coalesce(n, 1)) AS shared_revenue,
    count(DISTINCT sale_uid) AS sales_count
FROM facts
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY product_uid) AS n FROM bridge) USING (product_uid)
GROUP BY ALL
