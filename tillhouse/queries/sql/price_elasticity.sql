SELECT branch_key, category_id, line_count,
    CASE WHEN span < 0.001 THEN NULL WHEN abs(b) < 1e-9 THEN 0 ELSE b END AS elasticity,
    CASE WHEN span < 0.001 THEN NULL WHEN abs(a) < 1e-9 THEN 0 ELSE a END AS intercept
FROM (
    SELECT branch_key, category_id, count(*) AS line_count, max(x) - min(x) AS span,
        regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM (
        SELECT DISTINCT l.branch_key, l.id, category_id, ln(unit_price / price) AS x,
            ln(quantity) AS y
        FROM lines l
        JOIN links USING (branch_key, product_id)
        JOIN products p ON p.branch_key = l.branch_key AND p.id = product_id
        JOIN categories c ON c.branch_key = l.branch_key AND c.id = category_id
        WHERE quantity > 0 AND unit_price > 0 AND price > 0
    )
    GROUP BY ALL HAVING line_count >= 10
)
