-- uses: customer_loads=daily_customer_rows product_loads=daily_product_rows
-- uses: backfill_days ingest_currency_rates dim_customer dim_product
SELECT 'bronze_customers' AS table_name, count(*) AS row_count
FROM customer_loads WHERE _ingested_at = '2026-01-05'
UNION ALL SELECT 'bronze_products', count(*) FROM product_loads WHERE _ingested_at = '2026-01-05'
UNION ALL SELECT 'bronze_orders', count(*) FROM ingest_orders_json
UNION ALL SELECT 'bronze_currency', count(*) FROM ingest_currency_rates
UNION ALL SELECT 'silver_customers', count(*) FROM customer_extracts WHERE seen_at = '2026-01-05'
UNION ALL SELECT 'silver_products', count(*) FROM product_extracts WHERE seen_at = '2026-01-05'
UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'snap_customers', count(*) FROM snapshot_customers
UNION ALL SELECT 'snap_products', count(*) FROM snapshot_products
UNION ALL SELECT 'gold_dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'gold_dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold_fct_order_items', count(*) FROM backfill_days
