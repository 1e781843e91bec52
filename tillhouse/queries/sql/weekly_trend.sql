WITH series AS (
    SELECT branch_key, yearweek(monday)::INT AS week_key,
        coalesce(sum(line_total), 0)::DECIMAL(18, 2) AS revenue
    FROM registry
    CROSS JOIN (
        SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS monday
        FROM facts
    )
    LEFT JOIN facts USING (branch_key, monday)
    GROUP BY ALL
)
SELECT *, lag(revenue) OVER weeks AS previous_revenue,
    sum(revenue) OVER (weeks ROWS 4 PRECEDING)::DECIMAL(18, 2) AS five_week_revenue,
    sum(revenue) OVER (PARTITION BY branch_key, week_key // 100 ORDER BY week_key)::DECIMAL(18, 2)
        AS year_to_date_revenue,
    (SELECT revenue FROM series WHERE branch_key = s.branch_key AND week_key = s.week_key - 100)
        AS last_year_revenue
FROM series s
WINDOW weeks AS (PARTITION BY branch_key ORDER BY week_key)
