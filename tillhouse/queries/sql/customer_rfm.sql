SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_uid, (DATE '2026-01-01' - max(sale_day))::INT AS recency_days,
        count(DISTINCT sale_uid) AS frequency, sum(line_total)::DECIMAL(18, 2) AS monetary
    FROM facts GROUP BY ALL
)
