SELECT DISTINCT ON (l.branch_key, l.id) l.branch_key, l.id, change_id,
    coalesce(new_price, price) AS list_price,
    (quantity * (list_price - unit_price)::DECIMAL(24, 2))::DECIMAL(24, 2) AS discount
FROM lines l
JOIN sales s ON s.branch_key = l.branch_key AND s.id = l.sale_id
JOIN products p ON p.branch_key = l.branch_key AND p.id = l.product_id
LEFT JOIN valid_notices n
    ON n.branch_key = l.branch_key AND n.sku = p.sku AND changed_at <= sale_date
ORDER BY changed_at DESC, change_id DESC
