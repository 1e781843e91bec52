SELECT customer_uid, customer_key AS id, customer_name, now AS modified_date
FROM dim_customer, run
WHERE customer_uid IN (SELECT customer_uid FROM lost_facts)
