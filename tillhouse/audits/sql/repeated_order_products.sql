-- uses: silver_orders
SELECT order_id, product_id, count(*) AS line_count, count(DISTINCT order_status) AS status_count,
    sum(quantity)::BIGINT AS total_quantity, min(order_ts) AS first_order_ts,
    max(order_ts) AS last_order_ts
FROM silver_orders
GROUP BY ALL
HAVING count(*) > 1
