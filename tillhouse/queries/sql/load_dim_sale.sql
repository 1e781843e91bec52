SELECT sale_uid, sale_key, sale_number, source_system FROM dim_sale
