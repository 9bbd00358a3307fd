-- uses: labelled_fact
SELECT category, order_month, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers
FROM labelled_fact
GROUP BY GROUPING SETS ((category, order_month), (category))
