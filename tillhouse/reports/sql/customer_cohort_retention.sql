-- uses: fact_amounts
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    ((active_customers * 20000 + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
        AS retention_pct,
    coalesce(sum(amount), 0) AS revenue_azn
FROM fact_amounts
JOIN (
    SELECT customer_id, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM fact_amounts
    GROUP BY customer_id
) USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
