WITH scans AS (
    SELECT DISTINCT receipt_id, line_no, r.branch_key, customer_id, product_id, quantity,
        round(unit_price, 2) AS paid,
        TRY_CAST(quantity AS INT) * paid::DECIMAL(24, 2) AS amount,
        coalesce(p.id IS NOT NULL AND quantity BETWEEN 1 AND 2147483647 AND paid >= 0, false) AS ok
    FROM till_receipt r
    JOIN customers c ON c.branch_key = r.branch_key AND c.id = r.customer_id
    JOIN till_line USING (receipt_id)
    LEFT JOIN products p ON p.branch_key = r.branch_key AND p.id = product_id
    WHERE sale_date IS NOT NULL
),
accepted AS (
    SELECT receipt_id, sum(amount) AS total FROM scans
    GROUP BY receipt_id HAVING bool_and(ok) AND total <= 9999999999.99
),
highest AS (
    SELECT branch_key, max(sale_id) AS sale, max(line_id) AS line
    FROM (SELECT branch_key, sale_id, id AS line_id FROM lines
          UNION ALL SELECT branch_key, id, NULL FROM sales)
    GROUP BY branch_key
)
SELECT receipt_id, line_no, branch_key,
    greatest(sale, 0) + dense_rank() OVER (PARTITION BY branch_key ORDER BY receipt_id) AS sale_id,
    greatest(line, 0) + row_number() OVER (PARTITION BY branch_key ORDER BY receipt_id, line_no)
        AS sale_item_id,
    customer_id, product_id, quantity::INT AS quantity, paid::DECIMAL(12, 2) AS unit_price,
    amount::DECIMAL(14, 2) AS line_total, total::DECIMAL(12, 2) AS in_total
FROM scans JOIN accepted USING (receipt_id) LEFT JOIN highest USING (branch_key)
