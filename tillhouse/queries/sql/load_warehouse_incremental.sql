SELECT DISTINCT ON (sale_item_uid) sale_item_uid,
    CASE
        WHEN complete_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1
        WHEN complete_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2
        ELSE 3
    END AS load_run,
    branch_key, sale_uid, customer_uid, product_uid, line_total
FROM eligible
ORDER BY load_run, branch_key, id
