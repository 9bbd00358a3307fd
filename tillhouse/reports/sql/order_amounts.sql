-- uses: fact_amounts
SELECT order_month, order_id, sum(amount) AS amount FROM fact_amounts GROUP BY ALL
