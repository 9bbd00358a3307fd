-- uses: order_loads=topic_order_rows fact_amounts
SELECT date_trunc('hour', order_ts) AS hour_start, currency_code, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(amount) AS revenue_azn
FROM fact_amounts
WHERE order_status = 'PAID'
GROUP BY ALL
