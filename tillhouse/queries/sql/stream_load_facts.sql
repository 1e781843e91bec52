-- sale_item_key is left out: it depends on how the stream is cut into batches.
SELECT sale_item_uid, branch_key, sale_uid, customer_uid, product_uid,
    strftime(sale_day, '%Y%m%d')::INT AS sale_date_key, quantity, unit_price, line_total
FROM streamed_facts
