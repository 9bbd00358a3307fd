-- uses: fact_amounts
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_azn) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS spend_azn
    FROM fact_amounts
    GROUP BY customer_id
)
