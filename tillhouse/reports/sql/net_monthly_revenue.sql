-- uses: silver_orders=order_lines_upsert fact_amounts
SELECT order_month,
    coalesce(sum(amount), 0) AS gross_azn,
    coalesce(sum(amount) FILTER (order_status = 'CANCELLED'), 0) AS cancelled_azn,
    coalesce(sum(amount) FILTER (order_status = 'REFUNDED'), 0) AS refunded_azn,
    gross_azn - cancelled_azn - refunded_azn AS net_azn,
    count(*) - count(amount) AS unpriced_lines
FROM fact_amounts
GROUP BY order_month
