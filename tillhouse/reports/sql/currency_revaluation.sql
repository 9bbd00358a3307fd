-- uses: fact_amounts fact_at_daily_rates
SELECT order_month, currency_code,
    sum(quantity * original_unit_price::DECIMAL(28, 2)) AS original_amount,
    count(*) - count(amount + daily_amount) AS skipped_lines,
    coalesce(sum(daily_amount) FILTER (amount IS NOT NULL), 0) AS daily_rate_azn,
    coalesce(sum(amount) FILTER (daily_amount IS NOT NULL), 0) AS current_rate_azn,
    current_rate_azn - daily_rate_azn AS difference_azn
FROM fact_amounts
JOIN (
    SELECT order_item_key, quantity * unit_price_azn::DECIMAL(28, 2) AS daily_amount
    FROM fact_at_daily_rates
) USING (order_item_key)
GROUP BY order_month, currency_code
