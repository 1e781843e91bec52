SELECT sale_uid, restored_sale_id AS id, original_id,
    first(customer_key ORDER BY f.sale_date, f.customer_uid) AS customer_id,
    first(f.customer_uid ORDER BY f.sale_date, f.customer_uid) AS customer_uid,
    min(f.sale_date) AS sale_date, sum(line_total)::DECIMAL(12, 2) AS in_total, now AS modified_date
FROM lost_facts f, run
GROUP BY ALL
