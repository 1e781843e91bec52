WITH direct AS (
    SELECT table_name, branch_key, row_id AS id, min(request_id) AS request_id
    FROM targets ANTI JOIN blocked USING (request_id)
    GROUP BY ALL
)
SELECT *, false AS cascaded FROM direct
UNION ALL
SELECT 'sale_item', l.branch_key, l.id, request_id, true FROM lines l
JOIN direct d ON table_name = 'sale' AND d.branch_key = l.branch_key AND d.id = sale_id
UNION ALL
SELECT 'product_category', l.branch_key, l.id, request_id, true FROM links l
JOIN direct d ON table_name = 'product' AND d.branch_key = l.branch_key AND d.id = product_id
