-- uses: silver_customers silver_products dim_customer dim_product fact_order_items
SELECT 'silver_customers' AS table_name, count(*) AS row_count,
    count(DISTINCT customer_id) AS id_count
FROM silver_customers
UNION ALL SELECT 'silver_products', count(*), count(DISTINCT product_id) FROM silver_products
UNION ALL SELECT 'silver_orders', count(*), count(DISTINCT order_id) FROM silver_orders
UNION ALL SELECT 'snap_customers', count(*), count(DISTINCT customer_id) FROM snapshot_customers
UNION ALL SELECT 'snap_products', count(*), count(DISTINCT product_id) FROM snapshot_products
UNION ALL SELECT 'gold_dim_customer', count(*), count(DISTINCT customer_id) FROM dim_customer
UNION ALL SELECT 'gold_dim_product', count(*), count(DISTINCT product_id) FROM dim_product
UNION ALL SELECT 'gold_fct_order_items', count(*), count(DISTINCT order_id) FROM fact_order_items
