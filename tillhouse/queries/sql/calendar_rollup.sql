SELECT place_level, place, period, sum(quantity)::BIGINT AS total_quantity,
    sum(line_total)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT sale_uid) AS sales_count,
    count(DISTINCT customer_uid) AS customer_count
FROM (
    SELECT *, unnest(['all', strftime(sale_day, '%Y'), strftime(sale_day, '%Y-%m'),
                      strftime(sale_day, '%Y-Q') || quarter(sale_day)]) AS period
    FROM (
        SELECT *, unnest(['chain', 'region', 'branch']) AS place_level,
            unnest(['all', coalesce(region, 'unknown'), database_name]) AS place
        FROM facts
    )
)
GROUP BY ALL
