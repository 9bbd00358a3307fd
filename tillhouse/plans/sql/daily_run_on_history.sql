-- uses: customer_loads=customer_loads_with_first_day product_loads=product_loads_with_first_day
-- uses: order_loads=order_loads_with_first_day
-- uses: silver_orders rates_by_load_day current_customers current_products
SELECT date_trunc('month', order_date)::DATE AS order_month, category, country_code,
    sum(quantity * try_cast(
        round(unit_price::DECIMAL(20, 2) * if(currency_code = 'AZN', 1, rate_to_azn), 2)
        AS DECIMAL(18, 2))::DECIMAL(28, 2)) AS total_revenue_azn,
    count(DISTINCT order_id) AS total_orders
FROM (
    SELECT *, if(order_date = '2026-01-01', order_date, DATE '2026-01-05') AS day
    FROM silver_orders
)
LEFT JOIN rates_by_load_day USING (currency_code, day)
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products USING (product_id)
GROUP BY ALL
