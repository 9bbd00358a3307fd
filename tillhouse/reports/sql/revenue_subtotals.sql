-- uses: labelled_fact
SELECT grouping(order_month, category, country_code)::INTEGER AS rolled_up,
    order_month, category, country_code, sum(amount) AS total_revenue_azn,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM labelled_fact
GROUP BY CUBE (order_month, category, country_code)
HAVING count(*) > 0
