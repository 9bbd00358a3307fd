-- uses: labelled_fact
SELECT customer_id, customer_name, country_code, sum(amount) AS total_spent_azn,
    count(DISTINCT order_id) AS orders_count
FROM labelled_fact
GROUP BY ALL
ORDER BY total_spent_azn DESC NULLS FIRST, customer_id
LIMIT 10
