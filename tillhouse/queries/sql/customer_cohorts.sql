WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_uid, min(sale_month) AS cohort_month FROM facts GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_uid) AS active_customers, active_customers / cohort_size AS retention,
    sum(line_total)::DECIMAL(18, 2) AS revenue
FROM facts JOIN cohorts USING (customer_uid)
GROUP BY cohort_month, months_since, cohort_size
