SELECT change_id, branch_key, sku, product_name, new_price AS price, now AS modified_date, problem
FROM notices, run
