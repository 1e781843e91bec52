SELECT s.branch_key, s.id AS sale_id, in_total, count(l.id) AS line_count,
    coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS lines_total,
    (in_total - lines_total)::DECIMAL(18, 2) AS difference,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN in_total = 0 THEN 'never_set' ELSE 'mismatch' END
        AS finding
FROM sales s LEFT JOIN lines l ON l.branch_key = s.branch_key AND l.sale_id = s.id
GROUP BY s.branch_key, s.id, in_total HAVING in_total != lines_total
