SELECT branch_key, id, customer_id, sale_date,
    coalesce(total, in_total)::DECIMAL(12, 2) AS in_total,
    sale_uid, CASE WHEN total IS NULL THEN modified_date ELSE now END AS modified_date
FROM sales
LEFT JOIN (SELECT branch_key, sale_id AS id, sum(line_total) AS total FROM lines GROUP BY ALL)
    USING (branch_key, id), run
