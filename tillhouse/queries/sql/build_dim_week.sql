SELECT yearweek(monday)::INT AS week_key, monday AS week_start_date, monday + 6 AS week_end_date,
    isoyear(monday)::INT AS year, week(monday)::INT AS iso_week,
    CASE WHEN week_key BETWEEN 202252 AND 202601 THEN 1 ELSE 2 END AS load_run
FROM (
    SELECT unnest(generate_series(
        date_trunc('week', least(min(sale_day), DATE '2023-01-01')),
        greatest(max(sale_day), DATE '2025-12-31'),
        INTERVAL 7 DAYS
    ))::DATE AS monday
    FROM sales
)
