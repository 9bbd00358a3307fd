-- uses: silver_orders rate_calendar
SELECT *,
    try_cast(round(original_unit_price::DECIMAL(20, 2) * rate_to_azn, 2) AS DECIMAL(18, 2))
        AS unit_price_azn
FROM (
    SELECT order_item_key, order_date, line.currency_code, quantity,
        unit_price AS original_unit_price,
        if(line.currency_code = 'AZN', 1, rate_to_azn)::DECIMAL(18, 6) AS rate_to_azn
    FROM silver_orders AS line
    ASOF LEFT JOIN rate_calendar AS rate
        ON line.currency_code = rate.currency_code AND order_date >= rate_date
)
