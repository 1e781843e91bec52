SELECT product_uid, product_key, product_name, sku, source_system,
    now AS load_date, now AS valid_from, '9999-12-31' AS valid_to, true AS is_current
FROM dim_product, run
