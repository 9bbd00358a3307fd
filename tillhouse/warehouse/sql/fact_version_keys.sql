-- uses: silver_orders dim_customer dim_product
SELECT order_item_key, order_ts, customer_sk, product_sk
FROM silver_orders AS line
ASOF LEFT JOIN dim_customer AS c ON line.customer_id = c.customer_id AND order_ts >= c.valid_from
ASOF LEFT JOIN dim_product AS p ON line.product_id = p.product_id AND order_ts >= p.valid_from
