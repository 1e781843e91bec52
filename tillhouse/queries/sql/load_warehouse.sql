SELECT table_name, row_count, 0::BIGINT AS added_by_rerun
FROM (
    SELECT 'dim_branch' AS table_name, count(*) AS row_count FROM registry
    UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_category', count(*) FROM dim_category
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_sale', count(*) FROM dim_sale
    UNION ALL SELECT 'dim_product_category', count(*) FROM bridge
    UNION ALL SELECT 'dim_date', count(DISTINCT sale_day)
    FROM sales JOIN registry USING (branch_key)
    UNION ALL SELECT 'fact_sales', count(*) FROM facts
)
