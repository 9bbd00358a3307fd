-- uses: labelled_fact
SELECT order_month, category, country_code, sum(amount) AS total_revenue_azn,
    count(DISTINCT order_id) AS total_orders
FROM labelled_fact
GROUP BY ALL
