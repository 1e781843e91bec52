WITH
run AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS now),

-- The branch tables without repeated rows, and the registered branches.
customers AS (SELECT DISTINCT * FROM branch_customer),
products AS (SELECT DISTINCT * FROM branch_product),
categories AS (SELECT DISTINCT * FROM branch_category),
links AS (SELECT DISTINCT * FROM branch_product_category),
sales AS (SELECT DISTINCT *, timezone('UTC', sale_date)::DATE AS sale_day FROM branch_sale),
lines AS (
    SELECT DISTINCT *, (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(14, 2) AS line_total
    FROM branch_sale_item
),
registry AS (SELECT *, branch_name AS source_system FROM branch_registry),

-- Every delivered row of the six tables, repeats included.
delivered (table_name, branch_key, id, uid, modified_date) AS (
    SELECT 'customer', branch_key, id, customer_uid, modified_date FROM branch_customer
    UNION ALL SELECT 'product', branch_key, id, product_uid, modified_date FROM branch_product
    UNION ALL SELECT 'category', branch_key, id, category_uid, modified_date FROM branch_category
    UNION ALL SELECT 'product_category', branch_key, id, uid_product_category, modified_date
    FROM branch_product_category
    UNION ALL SELECT 'sale', branch_key, id, sale_uid, modified_date FROM branch_sale
    UNION ALL SELECT 'sale_item', branch_key, id, sale_item_uid, modified_date FROM branch_sale_item
),

-- The warehouse after one full load.
dim_customer AS (
    SELECT *, row_number() OVER (ORDER BY branch_key, id) AS customer_key
    FROM (SELECT DISTINCT ON (customer_uid) * FROM customers JOIN registry USING (branch_key)
          ORDER BY branch_key, id)
),
dim_product AS (
    SELECT *, row_number() OVER (ORDER BY branch_key, id) AS product_key
    FROM (SELECT DISTINCT ON (product_uid) * FROM products JOIN registry USING (branch_key)
          ORDER BY branch_key, id)
),
dim_category AS (
    SELECT *, row_number() OVER (ORDER BY branch_key, id) AS category_key
    FROM (SELECT DISTINCT ON (category_uid) * FROM categories JOIN registry USING (branch_key)
          ORDER BY branch_key, id)
),
dim_sale AS (
    SELECT *, 'SALE-' || id AS sale_number, row_number() OVER (ORDER BY branch_key, id) AS sale_key
    FROM (SELECT DISTINCT ON (sale_uid) * FROM sales JOIN registry USING (branch_key)
          ORDER BY branch_key, id)
),
bridge AS (
    SELECT DISTINCT ON (product_uid, category_uid) *
    FROM (
        SELECT DISTINCT ON (uid_product_category) l.*, product_uid, category_uid
        FROM links l
        JOIN registry USING (branch_key)
        JOIN products p ON p.branch_key = l.branch_key AND p.id = l.product_id
        JOIN categories c ON c.branch_key = l.branch_key AND c.id = l.category_id
        ORDER BY l.branch_key, l.id
    )
    ORDER BY branch_key, id
),
eligible AS (
    SELECT l.*, source_system, database_name, region, sale_uid, sale_date, sale_day, customer_uid,
        product_uid, yearweek(sale_day)::INT AS week_key,
        date_trunc('week', sale_day)::DATE AS monday,
        date_trunc('month', sale_day)::DATE AS sale_month,
        greatest(l.modified_date, s.modified_date, c.modified_date, p.modified_date) AS complete_at
    FROM lines l
    JOIN registry USING (branch_key)
    JOIN sales s ON s.branch_key = l.branch_key AND s.id = l.sale_id
    JOIN customers c ON c.branch_key = l.branch_key AND c.id = s.customer_id
    JOIN products p ON p.branch_key = l.branch_key AND p.id = l.product_id
    WHERE quantity > 0 AND unit_price >= 0
),
facts AS (SELECT DISTINCT ON (sale_item_uid) * FROM eligible ORDER BY branch_key, id),
keyed_facts AS (
    SELECT f.*, customer_key, product_key, sale_key,
        row_number() OVER (ORDER BY f.sale_date, sale_item_uid) AS sale_item_key
    FROM facts f
    JOIN dim_customer USING (customer_uid)
    JOIN dim_product USING (product_uid)
    JOIN dim_sale USING (sale_uid)
),
streamed_facts AS (
    SELECT DISTINCT ON (sale_item_uid) * FROM eligible ORDER BY modified_date, branch_key, id
),
basket_items AS (SELECT DISTINCT sale_uid, product_uid FROM facts),

-- The facts that the default restore starts from, with the id each sale gets.
lost_facts AS (
    SELECT f.*, CASE WHEN s.branch_key = f.branch_key THEN s.id END AS original_id,
        coalesce(original_id, f.sale_key + (
            SELECT greatest(max(id), 0) FROM dim_sale WHERE branch_key = f.branch_key
        )) AS restored_sale_id
    FROM keyed_facts f JOIN dim_sale s USING (sale_uid)
    WHERE f.database_name = 'shop_quay' AND year(f.sale_day) = 2024
),

-- The product feed, judged.
notices AS (
    SELECT DISTINCT change_id, branch_key, sku, product_name, changed_at,
        regexp_full_match(trim(price, ' '), '[+-]?[0-9]+([.][0-9]+)?') AS readable,
        CASE WHEN readable THEN TRY_CAST(round(TRY_CAST(
            regexp_extract(price, '[+-]?[0-9]+([.][0-9]{1,3})?') AS DECIMAL(38, 3)
        ), 2) AS DECIMAL(12, 2)) END AS new_price,
        CASE
            WHEN sku IS NULL OR product_name IS NULL OR price IS NULL THEN 'missing_value'
            WHEN length(product_name) > 50 THEN 'name_too_long'
            WHEN NOT readable THEN 'unreadable_price'
            WHEN new_price IS NULL THEN 'price_overflow'
            WHEN new_price < 0 THEN 'negative_price'
        END AS problem
    FROM product_feed
),
valid_notices AS (SELECT * FROM notices WHERE problem IS NULL),
latest_notices AS (
    SELECT DISTINCT ON (branch_key, sku) * FROM valid_notices
    ORDER BY changed_at DESC, change_id DESC
),

-- The existing rows that delete requests name, and those of them that are still in use.
targets AS (
    SELECT DISTINCT request_id, r.branch_key, table_name, id AS row_id
    FROM (
        SELECT request_id, branch_key,
            unnest(['sale', 'product', 'customer', 'category']) AS table_name,
            unnest([sale_id, product_id, customer_id, category_id]) AS id
        FROM delete_request
    ) r
    JOIN delivered USING (table_name, branch_key, id)
),
blocked AS (
    SELECT request_id, branch_key, table_name, row_id, count(*) AS referring_rows
    FROM targets JOIN (
        SELECT 'customer' AS table_name, branch_key, customer_id AS row_id FROM sales
        UNION ALL SELECT 'product', branch_key, product_id FROM lines
        UNION ALL SELECT 'category', branch_key, category_id FROM links
    ) USING (table_name, branch_key, row_id)
    GROUP BY ALL
)
