WITH series AS (
    SELECT branch_key, yearweek(monday)::INT AS week_key, count(DISTINCT sale_uid) AS sales_count
    FROM (
        SELECT branch_key,
            unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAYS))::DATE AS monday
        FROM facts GROUP BY branch_key
    )
    LEFT JOIN facts USING (branch_key, monday)
    GROUP BY ALL
)
SELECT *, median(sales_count::DOUBLE) OVER history AS usual_count,
    mad(sales_count::DOUBLE) OVER history AS deviation,
    abs(sales_count - usual_count) > 5 * greatest(deviation, 1) AS is_outlier
FROM series
WINDOW history AS (
    PARTITION BY branch_key ORDER BY week_key ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER history = 12
