-- uses: judged_order_rows fact_amounts
SELECT order_day, bronze_rows, rejected_rows,
    bronze_rows - rejected_rows - coalesce(lines, 0) AS repeated_rows,
        coalesce(lines, 0) AS fact_rows,
    coalesce(unpriced, 0) AS unpriced_rows, coalesce(revenue, 0) AS revenue_azn
FROM (
    SELECT left(order_ts, 10) AS order_day, count(*) AS bronze_rows, count(reason) AS rejected_rows
    FROM judged_order_rows GROUP BY ALL
)
LEFT JOIN (
    SELECT order_date::VARCHAR AS order_day, count(*) AS lines,
        count(*) - count(amount) AS unpriced,
        sum(amount) AS revenue
    FROM fact_amounts GROUP BY ALL
) USING (order_day)
