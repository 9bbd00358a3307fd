-- The fact with each line's month and amount.
-- uses: fact_order_items
SELECT *, date_trunc('month', order_date)::DATE AS order_month,
    (quantity * unit_price_azn::DECIMAL(28, 2))::DECIMAL(38, 2) AS amount
FROM fact_order_items
