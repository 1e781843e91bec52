SELECT table_name, rule, branch_key, key_value, count(*) AS row_count
FROM (
    SELECT table_name, 'id' AS rule, branch_key, id::VARCHAR AS key_value FROM delivered
    UNION ALL
    SELECT table_name,
        if(table_name = 'product_category', 'uid_' || table_name, table_name || '_uid'),
        branch_key, uid
    FROM (SELECT DISTINCT * FROM delivered)
    UNION ALL SELECT 'product', 'sku', branch_key, sku FROM products
    UNION ALL SELECT 'category', 'category_name', branch_key, category_name FROM categories
    UNION ALL SELECT 'product_category', 'pair', branch_key, product_id || ':' || category_id
    FROM links
)
GROUP BY ALL HAVING row_count > 1
