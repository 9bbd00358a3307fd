-- uses: order_calendar
SELECT *,
    if(count(*) OVER recent = 14, median(order_count) OVER recent, NULL)::DOUBLE AS typical_count,
    CASE
        WHEN order_count = 0 THEN 'missing'
        WHEN order_count < typical_count / 2 THEN 'low'
        WHEN order_count > typical_count * 2 THEN 'high'
        ELSE 'ok'
    END AS alert
FROM (
    SELECT order_date, count(DISTINCT order_id) AS order_count
    FROM order_calendar LEFT JOIN silver_orders USING (order_date)
    GROUP BY ALL
)
WINDOW recent AS (ORDER BY order_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
