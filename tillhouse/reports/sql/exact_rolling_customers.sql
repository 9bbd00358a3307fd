-- uses: order_calendar
SELECT today.order_date,
    count(DISTINCT customer_id) FILTER (line.order_date > today.order_date - 7) AS week_customers,
    count(DISTINCT customer_id) AS month_customers
FROM order_calendar AS today
LEFT JOIN silver_orders AS line
    ON line.order_date BETWEEN today.order_date - 29 AND today.order_date
GROUP BY today.order_date
