-- uses: basket_entries
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_entries)
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM counted) / (orders_a * orders_b)
    AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
WHERE pair_orders >= 3
