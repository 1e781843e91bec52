SELECT sku, count(*) AS branch_count, min(price) AS min_price,
    median(price::DECIMAL(13, 3)) AS median_price, max(price) AS max_price,
    first(branch_key ORDER BY price, branch_key) AS cheapest_branch_key
FROM (
    SELECT DISTINCT ON (branch_key, sku) * FROM products JOIN registry USING (branch_key)
    ORDER BY modified_date DESC, id DESC
)
GROUP BY sku HAVING branch_count > 1
