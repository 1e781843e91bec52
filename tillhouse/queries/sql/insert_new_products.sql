SELECT change_id, branch_key, sku, outcome,
    CASE WHEN outcome = 'inserted' THEN new_price END AS price,
    CASE WHEN outcome = 'inserted' THEN
        greatest(highest, 0)
        + row_number() OVER (PARTITION BY branch_key, outcome ORDER BY change_id)
    END AS product_id
FROM (
    SELECT *, CASE
        WHEN problem IS NOT NULL THEN 'invalid'
        WHEN EXISTS (FROM products p WHERE p.branch_key = n.branch_key AND p.sku = n.sku)
            THEN 'exists'
        WHEN EXISTS (FROM valid_notices e WHERE e.branch_key = n.branch_key AND e.sku = n.sku
                     AND e.change_id < n.change_id) THEN 'repeat'
        ELSE 'inserted'
    END AS outcome
    FROM notices n
)
LEFT JOIN (SELECT branch_key, max(id) AS highest FROM products GROUP BY ALL) USING (branch_key)
