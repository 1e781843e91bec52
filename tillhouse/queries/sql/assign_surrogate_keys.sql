SELECT sale_item_uid, row_number() OVER (ORDER BY load_run, branch_key, id) AS sale_item_key,
    load_run
FROM (
    SELECT DISTINCT ON (sale_item_uid) *,
        CASE WHEN modified_date < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1 ELSE 2 END AS load_run
    FROM lines
    ORDER BY load_run, branch_key, id
)
