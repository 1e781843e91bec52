SELECT l.branch_key, l.id, sale_uid, customer_id, sale_date, line_total,
    l.modified_date < s.modified_date AS line_came_first
FROM lines l JOIN sales s ON s.branch_key = l.branch_key AND s.id = l.sale_id
WHERE abs(epoch_us(l.modified_date) - epoch_us(s.modified_date)) <= 24 * 3600e6
