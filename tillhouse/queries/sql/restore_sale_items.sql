SELECT sale_item_uid, sale_item_key AS id, restored_sale_id AS sale_id, product_key AS product_id,
    sale_uid, product_uid, quantity, unit_price, line_total, now AS modified_date
FROM lost_facts, run
