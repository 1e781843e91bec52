SELECT branch_key, sku, row_number() OVER history::INT AS version_no, product_name,
    new_price AS price, changed_at AS valid_from,
    coalesce(strftime(timezone('UTC', lead(changed_at) OVER history), '%Y-%m-%d %H:%M:%S'),
        '9999-12-31 00:00:00') AS valid_to,
    lead(changed_at) OVER history IS NULL AS is_current
FROM (
    FROM (SELECT DISTINCT ON (branch_key, sku, changed_at) * FROM valid_notices
          ORDER BY change_id DESC)
    QUALIFY lag((product_name, new_price)) OVER (PARTITION BY branch_key, sku ORDER BY changed_at)
        IS DISTINCT FROM (product_name, new_price)
)
WINDOW history AS (PARTITION BY branch_key, sku ORDER BY changed_at)
