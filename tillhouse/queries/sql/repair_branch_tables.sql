WITH
-- Each table's rows with a fault, the first row of their uid and their final survivor.
parents_judged AS (
    SELECT 'customer' AS table_name, branch_key, id, customer_uid AS uid, customer_uid AS other_key,
        NULL AS fault
    FROM customers
    UNION ALL SELECT 'product', branch_key, id, product_uid, sku, if(price < 0, 'bad_value', NULL)
    FROM products
    UNION ALL SELECT 'category', branch_key, id, category_uid, category_name, NULL FROM categories
),
parents AS (
    SELECT table_name, branch_key, id, fault, false AS moved,
        min(if(fault IS NULL, id, NULL)) OVER (PARTITION BY table_name, branch_key, fault, name)
            AS survivor_id
    FROM (
        SELECT *,
            arg_min(other_key, id) OVER (PARTITION BY table_name, branch_key, fault, uid) AS name
        FROM parents_judged
    )
),
headers AS (
    SELECT 'sale' AS table_name, s.branch_key, s.id, if(c.id IS NULL, 'orphan', NULL) AS fault,
        c.survivor_id != c.id AS moved,
        if(c.id IS NULL, NULL, min(s.id) OVER (PARTITION BY s.branch_key, c.id IS NULL, sale_uid))
            AS survivor_id
    FROM sales s
    LEFT JOIN parents c
        ON c.table_name = 'customer' AND c.branch_key = s.branch_key AND c.id = s.customer_id
),
children_judged AS (
    SELECT child.table_name, child.branch_key, child.id, uid,
        if(other_table = 'sale', uid, p.survivor_id || ':' || o.survivor_id) AS other_key,
        CASE
            WHEN is_bad THEN 'bad_value'
            WHEN p.survivor_id IS NULL OR o.survivor_id IS NULL THEN 'orphan'
        END AS fault,
        p.survivor_id != p.id OR o.survivor_id != o.id AS moved
    FROM (
        SELECT 'product_category' AS table_name, branch_key, id, uid_product_category AS uid,
            product_id, 'category' AS other_table, category_id AS other_id, false AS is_bad
        FROM links
        UNION ALL SELECT 'sale_item', branch_key, id, sale_item_uid, product_id, 'sale', sale_id,
            quantity <= 0 OR unit_price < 0
        FROM lines
    ) child
    LEFT JOIN parents p
        ON p.table_name = 'product' AND p.branch_key = child.branch_key AND p.id = product_id
    LEFT JOIN (FROM parents UNION ALL FROM headers) o
        ON o.table_name = other_table AND o.branch_key = child.branch_key AND o.id = other_id
),
children AS (
    SELECT table_name, branch_key, id, fault, moved,
        min(if(fault IS NULL, id, NULL)) OVER (PARTITION BY table_name, branch_key, fault, name)
    FROM (
        SELECT *,
            arg_min(other_key, id) OVER (PARTITION BY table_name, branch_key, fault, uid) AS name
        FROM children_judged
    )
)
SELECT table_name, branch_key, id,
    coalesce(fault, CASE WHEN survivor_id != id THEN 'merged' WHEN moved THEN 'repointed' END)
        AS action,
    survivor_id
FROM (FROM parents UNION ALL FROM headers UNION ALL FROM children)
WHERE action IS NOT NULL
