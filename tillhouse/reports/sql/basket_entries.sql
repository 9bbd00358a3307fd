-- uses: silver_orders
SELECT DISTINCT order_id, product_id FROM silver_orders WHERE order_id <> '' AND product_id <> ''
