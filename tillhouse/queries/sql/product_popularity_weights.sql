SELECT branch_key, id AS product_id, is_popular,
    (if(is_popular, 3, 1) * CASE WHEN price < 500 THEN 2 WHEN price > 10000 THEN 0.3 ELSE 1 END)
        ::DECIMAL(3, 1) AS weight
FROM (
    SELECT *, EXISTS (
        FROM category_keyword k WHERE k.is_popular AND contains(lower(product_name), lower(keyword))
    ) AS is_popular
    FROM products
)
