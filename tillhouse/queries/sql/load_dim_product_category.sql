SELECT product_uid, category_uid, uid_product_category AS source_uid,
    row_number() OVER (ORDER BY b.branch_key, b.id) AS product_category_key,
    product_key, category_key, now AS load_date
FROM bridge b JOIN dim_product USING (product_uid) JOIN dim_category USING (category_uid), run
