SELECT table_name, uid, count(DISTINCT branch_key) AS branch_count,
    min(branch_key) AS winner_branch_key, first(id ORDER BY branch_key, id) AS winner_id,
    count(DISTINCT content) AS variants
FROM (
    SELECT 'customer' AS table_name, customer_uid AS uid, branch_key, id, [customer_name] AS content
    FROM customers
    UNION ALL SELECT 'product', product_uid, branch_key, id, [sku, product_name] FROM products
    UNION ALL SELECT 'category', category_uid, branch_key, id, [category_name] FROM categories
    UNION ALL SELECT 'sale', sale_uid, branch_key, id, [sale_date::VARCHAR] FROM sales
)
JOIN registry USING (branch_key)
GROUP BY ALL HAVING branch_count > 1
