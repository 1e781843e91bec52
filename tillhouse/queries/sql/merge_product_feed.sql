SELECT branch_key, sku, id AS old_id, id, product_uid,
    coalesce(n.product_name, p.product_name) AS product_name, coalesce(new_price, price) AS price,
    CASE WHEN change_id IS NULL THEN modified_date ELSE now END AS modified_date,
    CASE WHEN change_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM products p LEFT JOIN latest_notices n USING (branch_key, sku), run
UNION ALL
SELECT branch_key, sku, NULL,
    greatest(highest, 0) + row_number() OVER (PARTITION BY branch_key ORDER BY change_id),
    regexp_replace(md5(concat_ws(':', 'feed/product', change_id, branch_key, sku)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-8\3-a\4-\5'),
    product_name, new_price, now, 'inserted'
FROM latest_notices
ANTI JOIN products USING (branch_key, sku)
LEFT JOIN (SELECT branch_key, max(id) AS highest FROM products GROUP BY ALL) USING (branch_key), run
