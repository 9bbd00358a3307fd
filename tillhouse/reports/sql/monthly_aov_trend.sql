-- Whole cents are divided, because DuckDB divides decimals as doubles.
-- uses: order_amounts
SELECT order_month,
    ((((sum(amount) * 200)::HUGEINT + count(amount))
        // nullif(2 * count(amount), 0))::DECIMAL(35, 0)
        * 0.01)::DECIMAL(38, 2) AS average_order_value_azn,
    sum(amount) AS total_monthly_revenue_azn
FROM order_amounts
GROUP BY order_month
