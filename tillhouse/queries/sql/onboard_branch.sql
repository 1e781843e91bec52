WITH offers AS (
    SELECT 'dim_' || table_name AS table_name, uid, branch_key, id, source_system,
        database_name = 'shop_quay' AS is_new
    FROM delivered JOIN registry USING (branch_key)
    WHERE table_name IN ('customer', 'category', 'product', 'sale')
    UNION ALL
    SELECT 'fact_sales', sale_item_uid, branch_key, id, source_system, database_name = 'shop_quay'
    FROM eligible
)
SELECT DISTINCT ON (table_name, uid) table_name, uid, is_new, source_system
FROM offers SEMI JOIN (FROM offers WHERE is_new) USING (table_name, uid)
ORDER BY is_new, branch_key, id
