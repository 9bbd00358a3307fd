-- uses: silver_orders
SELECT order_id, column_name, min(value) AS least_value, max(value) AS greatest_value
FROM (SELECT * REPLACE (order_date::VARCHAR AS order_date) FROM silver_orders)
    UNPIVOT (value FOR column_name IN (customer_id, currency_code, order_date))
GROUP BY ALL
HAVING count(DISTINCT value) > 1
