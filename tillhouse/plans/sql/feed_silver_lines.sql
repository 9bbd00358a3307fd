-- The silver lines of the five days of the order feed.
-- uses: order_loads=feed_order_rows silver_orders
SELECT * FROM silver_orders
