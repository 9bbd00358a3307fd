-- uses: fact_quality_tests dim_product silver_customers silver_products
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'gold_fct_order_items' AS table_name, column_name, test_name, failures
    FROM fact_quality_tests
    UNION ALL SELECT 'gold_fct_order_items', 'product_id', 'relationships', count(product_id)
    FROM fact_order_items ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'silver_orders', 'order_status', 'not_null', count(*)
    FROM silver_orders WHERE order_status IS NULL
    UNION ALL SELECT 'silver_orders', 'product_id', 'relationships', count(product_id)
    FROM silver_orders ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'silver_customers', 'customer_name', 'unique', count(customer_name)
    FROM (SELECT customer_name FROM silver_customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'silver_customers', 'customer_segment', 'not_null', count(*)
    FROM silver_customers WHERE customer_segment IS NULL
    UNION ALL
    SELECT 'silver_customers', 'country_code', 'accepted_values', count(DISTINCT country_code)
    FROM silver_customers WHERE country_code NOT IN ('AZ', 'TR', 'RU', 'US', 'DE', 'GE')
    UNION ALL SELECT 'silver_products', 'product_id', 'unique', count(product_id)
    FROM (SELECT product_id FROM silver_products GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'silver_products', 'category', 'not_null', count(*)
    FROM silver_products WHERE category IS NULL
)
