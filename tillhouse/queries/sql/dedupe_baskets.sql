SELECT DISTINCT ON (receipt_id, product_id) receipt_id, product_id, line_no, quantity, unit_price,
    count(DISTINCT line_no) OVER (PARTITION BY receipt_id, product_id) - 1 AS dropped_scans
FROM till_line
WHERE product_id IS NOT NULL
ORDER BY line_no
