-- uses: feed_silver_lines rates_by_load_day
SELECT order_item_key, order_id, customer_id, product_id, order_ts, order_date, order_status,
    quantity, unit_price AS original_unit_price, currency_code,
    try_cast(round(unit_price::DECIMAL(20, 2) * if(currency_code = 'AZN', 1, rate_to_azn), 2)
        AS DECIMAL(18, 2)) AS unit_price_azn
FROM (SELECT *, order_date AS day FROM feed_silver_lines)
LEFT JOIN rates_by_load_day USING (currency_code, day)
