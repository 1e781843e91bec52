SELECT branch_key, date_trunc('month', sale_day)::DATE AS sale_month, count(*) AS line_count,
    count(*) FILTER (hours < 0) AS early,
    count(*) FILTER (hours BETWEEN 0 AND 1) AS within_hour,
    count(*) FILTER (hours > 1 AND hours <= 24) AS within_day,
    count(*) FILTER (hours > 24 AND hours <= 168) AS within_week,
    count(*) FILTER (hours > 168) AS later,
    count(*) FILTER (yearweek(timezone('UTC', modified_date)) > yearweek(sale_day)) AS missed_week,
    floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM (
    SELECT l.*, sale_day, epoch_us(l.modified_date) - epoch_us(sale_date) AS delay,
        delay / 3.6e9 AS hours
    FROM lines l JOIN sales s ON s.branch_key = l.branch_key AND s.id = l.sale_id
)
GROUP BY ALL
