SELECT DISTINCT table_name, row_key, column_name
FROM (
    SELECT 'product_feed' AS table_name, change_id::VARCHAR AS row_key,
        unnest(['sku', 'product_name', 'price']) AS column_name,
        unnest([sku IS NULL, product_name IS NULL, price IS NULL]) AS is_missing
    FROM product_feed
    UNION ALL
    SELECT 'till_receipt', receipt_id::VARCHAR, unnest(['customer_id', 'sale_date']),
        unnest([customer_id IS NULL, sale_date IS NULL])
    FROM till_receipt
    UNION ALL
    SELECT 'till_line', receipt_id || ':' || line_no,
        unnest(['product_id', 'quantity', 'unit_price']),
        unnest([product_id IS NULL, quantity IS NULL, unit_price IS NULL])
    FROM till_line
)
WHERE is_missing
