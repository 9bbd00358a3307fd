-- Every day from the first order to the last.
-- uses: silver_orders
SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
FROM silver_orders
