-- uses: order_loads=topic_order_rows silver_orders
SELECT * FROM silver_orders
