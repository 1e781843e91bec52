SELECT product_uid, product_key AS id, sku, product_name, unit_price AS price,
    count(*) OVER (PARTITION BY sku) > 1 AS sku_clash, now AS modified_date
FROM (
    SELECT DISTINCT ON (product_uid) product_uid, unit_price FROM lost_facts
    ORDER BY sale_date DESC, sale_item_uid DESC
)
JOIN dim_product USING (product_uid), run
