SELECT l.branch_key, l.id, sale_item_uid,
    CASE
        WHEN l.branch_key NOT IN (SELECT branch_key FROM registry) THEN 'unregistered_branch'
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price < 0 THEN 'bad_price'
        WHEN s.id IS NULL THEN 'missing_sale'
        WHEN c.id IS NULL THEN 'missing_customer'
        WHEN p.id IS NULL THEN 'missing_product'
        ELSE 'duplicate_uid'
    END AS reason,
    line_total
FROM (FROM lines ANTI JOIN facts USING (branch_key, id)) l
LEFT JOIN sales s ON s.branch_key = l.branch_key AND s.id = l.sale_id
LEFT JOIN customers c ON c.branch_key = l.branch_key AND c.id = s.customer_id
LEFT JOIN products p ON p.branch_key = l.branch_key AND p.id = l.product_id
