-- uses: silver_orders
SELECT *, ((unique_orders * 20000 + grand_total) // (2 * grand_total) * 0.01)::DECIMAL(5, 2)
    AS rate_pct
FROM (
    SELECT order_status, count(DISTINCT order_id) AS unique_orders,
        (SELECT count(DISTINCT order_id) FROM silver_orders) AS grand_total
    FROM silver_orders
    GROUP BY order_status
)
