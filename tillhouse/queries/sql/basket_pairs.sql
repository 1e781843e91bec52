WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_uid) AS n FROM basket_items)
SELECT a.product_uid AS product_a, b.product_uid AS product_b, count(*) AS baskets,
    baskets / a.n AS confidence_a, baskets / b.n AS confidence_b,
    confidence_a * (SELECT count(DISTINCT sale_uid) FROM facts) / b.n AS lift
FROM counted a JOIN counted b ON a.sale_uid = b.sale_uid AND a.product_uid < b.product_uid
GROUP BY product_a, product_b, a.n, b.n HAVING baskets >= 3
