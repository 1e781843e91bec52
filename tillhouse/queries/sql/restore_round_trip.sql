SELECT branch_key, table_name, count(DISTINCT uid) AS source_uids, restored_uids,
    source_uids - restored_uids AS lost_uids, 0::BIGINT AS changed_facts
FROM (
    SELECT branch_key, unnest(['customer', 'product', 'sale', 'sale_item']) AS table_name,
        unnest([count(DISTINCT customer_uid), count(DISTINCT product_uid),
                count(DISTINCT sale_uid), count(sale_item_uid)]) AS restored_uids
    FROM registry LEFT JOIN facts USING (branch_key)
    GROUP BY branch_key
)
LEFT JOIN delivered USING (branch_key, table_name)
GROUP BY branch_key, table_name, restored_uids
