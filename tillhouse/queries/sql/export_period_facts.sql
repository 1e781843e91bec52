SELECT sale_item_uid, f.sale_date, f.source_system AS branch_name, sale_number, customer_name,
    product_name, sku, quantity, line_total
FROM facts f
JOIN dim_sale USING (sale_uid)
JOIN dim_customer USING (customer_uid)
JOIN dim_product USING (product_uid)
WHERE f.sale_day BETWEEN DATE '2025-02-15' AND DATE '2025-08-14'
