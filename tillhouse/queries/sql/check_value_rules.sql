WITH sold AS (
    SELECT 'branch_sale_item' AS table_name, branch_key || ':' || id AS row_key,
        quantity, unit_price
    FROM lines
    UNION SELECT 'till_line', receipt_id || ':' || line_no, quantity, round(unit_price, 2)
    FROM till_line
)
SELECT table_name, row_key, 'quantity_positive' AS rule, quantity::DECIMAL(22, 2) AS bad_value
FROM sold WHERE quantity <= 0
UNION ALL
SELECT table_name, row_key, 'unit_price_not_negative', unit_price FROM sold WHERE unit_price < 0
UNION ALL
SELECT 'branch_product', branch_key || ':' || id, 'price_not_negative', price
FROM products WHERE price < 0
