SELECT DISTINCT table_name, row_key, rule
FROM (
    SELECT 'product_feed' AS table_name, change_id::VARCHAR AS row_key,
        unnest(['name_length', 'price_range']) AS rule,
        unnest([length(product_name) > 50, readable AND new_price IS NULL]) AS is_broken
    FROM notices
    UNION ALL
    SELECT 'till_line', receipt_id || ':' || line_no,
        unnest(['quantity_range', 'unit_price_range', 'line_total_range']),
        unnest([NOT quantity_fits, NOT price_fits, CASE WHEN quantity_fits AND price_fits
            THEN abs(quantity * round(unit_price, 2)) > 999999999999.99 END])
    FROM (
        SELECT *, quantity BETWEEN -2147483648 AND 2147483647 AS quantity_fits,
            abs(round(unit_price, 2)) <= 9999999999.99 AS price_fits
        FROM till_line
    )
)
WHERE is_broken
