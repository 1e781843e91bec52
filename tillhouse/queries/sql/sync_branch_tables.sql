WITH
-- All six tables in one shape: a row has up to two references, a and b.
rows AS (
    SELECT 'customer' AS table_name, branch_key, id, modified_date, customer_uid AS uid,
        customer_name AS name
    FROM customers
    UNION ALL BY NAME SELECT 'product' AS table_name, branch_key, id, modified_date,
        product_uid AS uid, product_name AS name, sku, price
    FROM products
    UNION ALL BY NAME SELECT 'category' AS table_name, branch_key, id, modified_date,
        category_uid AS uid, category_name AS name
    FROM categories
    UNION ALL BY NAME SELECT 'product_category' AS table_name, branch_key, id, modified_date,
        uid_product_category AS uid, 'product' AS a_table, product_id AS a,
        'category' AS b_table, category_id AS b
    FROM links
    UNION ALL BY NAME SELECT 'sale' AS table_name, branch_key, id, modified_date, sale_uid AS uid,
        'customer' AS a_table, customer_id AS a, sale_date, in_total AS price
    FROM sales
    UNION ALL BY NAME SELECT 'sale_item' AS table_name, branch_key, id, modified_date,
        sale_item_uid AS uid, 'product' AS a_table, product_id AS a, 'sale' AS b_table,
        sale_id AS b, quantity, unit_price AS price
    FROM lines
),
translated AS (
    SELECT g.table_name, g.branch_key AS giver, g.id, r.branch_key AS receiver,
        min(r.id) AS local_id
    FROM rows g JOIN rows r USING (table_name, uid) GROUP BY ALL
),
newest AS (
    SELECT DISTINCT ON (table_name, uid) * FROM rows ORDER BY modified_date DESC, branch_key, id
),
offers AS (
    SELECT r.table_name, r.branch_key, r.id, r AS old, n.name, n.sku, n.price, n.quantity,
        n.sale_date, coalesce(ta.local_id, r.a) AS a, coalesce(tb.local_id, r.b) AS b
    FROM rows r JOIN newest n ON n.table_name = r.table_name AND n.uid = r.uid
    LEFT JOIN translated ta ON ta.table_name = n.a_table AND ta.giver = n.branch_key
        AND ta.id = n.a AND ta.receiver = r.branch_key
    LEFT JOIN translated tb ON tb.table_name = n.b_table AND tb.giver = n.branch_key
        AND tb.id = n.b AND tb.receiver = r.branch_key
    WHERE r.branch_key != n.branch_key OR r.id != n.id
),
claims AS (
    SELECT table_name, branch_key, id, is_offer, CASE table_name
        WHEN 'product' THEN sku WHEN 'category' THEN name WHEN 'product_category' THEN a || ':' || b
    END AS claim
    FROM (
        SELECT table_name, branch_key, id, sku, name, a, b, false AS is_offer FROM rows
        UNION ALL SELECT table_name, branch_key, id, sku, name, a, b, true FROM offers
    )
),
clashes AS (
    SELECT table_name, branch_key, mine.id, true AS clashes
    FROM claims mine JOIN claims other USING (table_name, branch_key, claim)
    WHERE mine.is_offer
    GROUP BY ALL
    HAVING bool_or(other.id != mine.id) AND NOT bool_or(other.id = mine.id AND NOT other.is_offer)
),
judged AS (
    SELECT *, CASE
        WHEN quantity <= 0 OR (price < 0 AND table_name != 'sale') THEN 'bad_value'
        WHEN clashes THEN 'key_clash'
        ELSE 'updated'
    END AS outcome, outcome = 'updated' AS is_made
    FROM offers LEFT JOIN clashes USING (table_name, branch_key, id)
)
SELECT table_name, branch_key, id, outcome,
    if(is_made, list_count(list_filter([
        name != old.name, sku != old.sku, price != old.price, quantity != old.quantity,
        sale_date != old.sale_date, a != old.a, b != old.b
    ], lambda differs: differs)), 0)::INT AS changed_columns,
    if(is_made, name, old.name) AS name,
    (
        if(is_made, price, old.price)::DECIMAL(22, 2)
        * coalesce(if(is_made, quantity, old.quantity), 1)
    )::DECIMAL(14, 2) AS amount,
    if(is_made, now, old.modified_date) AS modified_date
FROM judged, run
