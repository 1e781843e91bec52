SELECT database_name, table_name, count(id) AS rows_received, count(DISTINCT id) AS rows_stored,
    max(id) AS max_id, max(modified_date) AS last_modified
FROM (
    SELECT *, unnest(
        ['customer', 'product', 'category', 'product_category', 'sale', 'sale_item']
    ) AS table_name
    FROM registry
)
LEFT JOIN delivered USING (branch_key, table_name)
GROUP BY ALL
