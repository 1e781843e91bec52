WITH restored_links AS (
    SELECT DISTINCT product_uid, category_name
    FROM bridge JOIN dim_category USING (category_uid)
    WHERE product_uid IN (SELECT product_uid FROM lost_facts)
)
SELECT 'sale' AS table_name, count(DISTINCT sale_uid) AS row_count,
    coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS amount
FROM lost_facts
UNION ALL SELECT 'sale_item', count(*), coalesce(sum(line_total), 0)::DECIMAL(18, 2) FROM lost_facts
UNION ALL SELECT 'customer', count(DISTINCT customer_uid), NULL FROM lost_facts
UNION ALL SELECT 'product', count(DISTINCT product_uid), NULL FROM lost_facts
UNION ALL SELECT 'product_category', count(*), NULL FROM restored_links
UNION ALL SELECT 'category', count(DISTINCT category_name), NULL FROM restored_links
