SELECT table_name, branch_key, old_mark, count(*) AS rows_extracted,
    count(*) FILTER (modified_date <= old_mark) AS rows_seen_before, max(modified_date) AS new_mark
FROM (
    SELECT DISTINCT *,
        max(modified_date) FILTER (modified_date < TIMESTAMPTZ '2025-10-01 00:00:00+00')
            OVER (PARTITION BY table_name, branch_key) AS old_mark
    FROM delivered
)
WHERE old_mark IS NULL OR modified_date >= old_mark - INTERVAL 24 HOURS
GROUP BY ALL
