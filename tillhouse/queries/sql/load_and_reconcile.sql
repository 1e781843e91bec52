SELECT branch_key, coalesce(source.n, 0) AS source_lines,
    coalesce(source.amount, 0)::DECIMAL(18, 2) AS source_revenue,
    coalesce(loaded.n, 0) AS fact_lines, coalesce(loaded.amount, 0)::DECIMAL(18, 2) AS fact_revenue,
    coalesce(cells, 0) AS mart_rows, fact_revenue AS mart_revenue,
    (source_revenue - fact_revenue)::DECIMAL(18, 2) AS skipped_revenue
FROM registry
LEFT JOIN (
    SELECT branch_key, count(*) AS n, sum(line_total) AS amount FROM lines GROUP BY ALL
) source
    USING (branch_key)
LEFT JOIN (
    SELECT branch_key, count(*) AS n, sum(line_total) AS amount,
        count(DISTINCT (week_key, product_uid)) AS cells
    FROM facts GROUP BY ALL
) loaded USING (branch_key)
