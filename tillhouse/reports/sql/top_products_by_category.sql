-- uses: labelled_fact
SELECT order_month, category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY sum(amount) DESC,
        product_id)::INTEGER
        AS product_rank,
    product_id, product_name, sum(amount) AS revenue_azn, sum(quantity)::BIGINT AS units
FROM labelled_fact
WHERE amount IS NOT NULL
GROUP BY order_month, category, product_id, product_name
QUALIFY product_rank <= 10
