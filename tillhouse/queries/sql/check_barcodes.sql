SELECT branch_key, id AS product_id, sku,
    CASE WHEN expected_digit IS NULL THEN 'not_13_digits' ELSE 'wrong_check_digit' END AS problem,
    expected_digit
FROM (
    SELECT *, CASE WHEN regexp_full_match(sku, '[0-9]{13}') THEN
        (1000 - list_sum([sku[i]::INT * (3 - i % 2 * 2) FOR i IN range(1, 13)])) % 10
    END::INT AS expected_digit
    FROM products
)
WHERE expected_digit IS NULL OR expected_digit::VARCHAR != sku[13]
