SELECT branch_key, sku, change_id, changed_at, product_name, new_price AS price,
    lowest_price, highest_price
FROM latest_notices
JOIN (
    SELECT branch_key, sku, min(new_price) AS lowest_price, max(new_price) AS highest_price
    FROM valid_notices GROUP BY ALL
) USING (branch_key, sku)
