SELECT week_key, branch_key, monday AS week_start_date, monday + 6 AS week_end_date,
    source_system AS branch_name, sum(quantity)::BIGINT AS total_quantity,
    sum(line_total)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT sale_uid) AS sales_count
FROM facts
GROUP BY ALL
