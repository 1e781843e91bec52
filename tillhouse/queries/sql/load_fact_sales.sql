SELECT sale_item_uid, sale_item_key, customer_key, product_key, sale_key, branch_key,
    strftime(sale_day, '%Y%m%d')::INT AS sale_date_key, sale_uid, customer_uid, product_uid,
    quantity, unit_price, line_total, sale_date, source_system, now AS load_date
FROM keyed_facts, run
