WITH taken AS (
    SELECT product_uid, product_key, category_uid, category_key, category_name, link_key
    FROM (SELECT *, row_number() OVER (ORDER BY branch_key, id) AS link_key FROM bridge)
    JOIN dim_category USING (category_uid)
    JOIN (SELECT DISTINCT product_uid, product_key FROM lost_facts) USING (product_uid)
)
SELECT t.product_uid, category_name, merged.category_uid, min(t.link_key) AS id,
    t.product_key AS product_id, merged.category_key AS category_id
FROM taken t
JOIN (SELECT DISTINCT ON (category_name) * FROM taken ORDER BY category_uid) merged
    USING (category_name)
GROUP BY ALL
