SELECT week_key, branch_key, count(*) FILTER (NOT is_old) AS new_facts,
    coalesce(sum(line_total) FILTER (is_old), 0)::DECIMAL(18, 2) AS revenue_before,
    sum(line_total)::DECIMAL(18, 2) AS revenue_after,
    count(DISTINCT sale_uid) FILTER (is_old) AS sales_before,
    count(DISTINCT sale_uid) AS sales_after
FROM (SELECT *, modified_date < TIMESTAMPTZ '2025-01-06 00:00:00+00' AS is_old FROM facts)
WHERE sale_day < DATE '2025-01-06'
GROUP BY ALL HAVING new_facts > 0
