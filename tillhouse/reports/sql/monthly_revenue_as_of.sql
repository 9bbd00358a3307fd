-- uses: fact_amounts fact_version_keys
SELECT order_month, category, country_code, sum(amount) AS total_revenue_azn,
    count(DISTINCT order_id) AS total_orders
FROM fact_amounts
JOIN fact_version_keys USING (order_item_key)
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
GROUP BY ALL
