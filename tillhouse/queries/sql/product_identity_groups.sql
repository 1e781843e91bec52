WITH RECURSIVE tags AS (
    SELECT [branch_key, id] AS product, unnest(['uid ' || product_uid, 'sku ' || sku]) AS tag
    FROM products
),
linked AS (SELECT DISTINCT a.product, b.product AS other FROM tags a JOIN tags b USING (tag)),
reached AS (
    FROM linked
    UNION SELECT r.product, l.other FROM reached r JOIN linked l ON l.product = r.other
)
SELECT product[1] AS branch_key, product[2] AS product_id, min(other)[1] AS group_branch_key,
    min(other)[2] AS group_product_id, count(*) AS group_size
FROM reached
GROUP BY product
