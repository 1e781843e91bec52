WITH named AS (
    SELECT branch_key, id, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
    FROM customers WHERE name != ''
)
SELECT a.branch_key, a.id, min(b.id) AS earlier_id,
    arg_min(a.name != b.name, b.id)::INT AS distance, count(*) AS earlier_count
FROM named a JOIN named b ON a.branch_key = b.branch_key AND b.id < a.id
-- levenshtein counts bytes, so it only narrows the pairs down for the test by code point.
WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN a.name = b.name OR list_bool_or([
    left(a.name, i) = left(b.name, i) AND (
        substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
        OR substr(a.name, i + 1) = substr(b.name, i + 2)
    ) FOR i IN range(length(a.name) + 1)
]) END
GROUP BY ALL
