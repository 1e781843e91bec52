WITH pairs AS (
    SELECT sale_uid, a.product_uid AS prefix, b.product_uid AS tail
    FROM basket_items a JOIN basket_items b USING (sale_uid)
    WHERE a.product_uid < b.product_uid
    QUALIFY count(*) OVER (PARTITION BY a.product_uid, b.product_uid) >= 10
),
triples AS (
    SELECT sale_uid, s.prefix || ',' || s.tail AS prefix, product_uid AS tail
    FROM pairs s JOIN basket_items USING (sale_uid)
    WHERE s.tail < product_uid
    QUALIFY count(*) OVER (PARTITION BY s.prefix, s.tail, product_uid) >= 10
),
fours AS (
    SELECT sale_uid, s.prefix || ',' || s.tail AS prefix, product_uid AS tail
    FROM triples s JOIN basket_items USING (sale_uid)
    WHERE s.tail < product_uid
)
SELECT prefix || ',' || tail AS products, set_size, count(*) AS baskets
FROM (
    SELECT *, 2 AS set_size FROM pairs
    UNION ALL SELECT *, 3 FROM triples
    UNION ALL SELECT *, 4 FROM fours
)
GROUP BY ALL HAVING baskets >= 10
