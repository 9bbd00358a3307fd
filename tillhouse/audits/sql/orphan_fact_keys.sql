-- uses: fact_amounts dim_customer dim_product
SELECT entity, missing_id, count(*) AS line_count, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, sum(amount) AS revenue_azn
FROM (
    SELECT 'customer' AS entity, customer_id AS missing_id, order_date, amount
    FROM fact_amounts ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, order_date, amount
    FROM fact_amounts ANTI JOIN dim_product USING (product_id)
)
GROUP BY ALL
