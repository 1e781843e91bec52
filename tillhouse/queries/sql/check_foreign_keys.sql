SELECT table_name, branch_key, id, parent || '_id' AS column_name, missing_id
FROM (
    SELECT 'sale' AS table_name, branch_key, id, 'customer' AS parent, customer_id AS missing_id
    FROM sales
    UNION ALL SELECT 'product_category', branch_key, id, 'product', product_id FROM links
    UNION ALL SELECT 'product_category', branch_key, id, 'category', category_id FROM links
    UNION ALL SELECT 'sale_item', branch_key, id, 'sale', sale_id FROM lines
    UNION ALL SELECT 'sale_item', branch_key, id, 'product', product_id FROM lines
) child
ANTI JOIN delivered d
    ON d.table_name = parent AND d.branch_key = child.branch_key AND d.id = missing_id
