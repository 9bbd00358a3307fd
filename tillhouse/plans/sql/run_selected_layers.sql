-- uses: load_days=landed_days customer_loads=daily_customer_rows product_loads=daily_product_rows
-- uses: backfill_days dim_customer dim_product
WITH calls(call_number, selection) AS (
    VALUES (1, 'bronze'), (2, 'silver_orders'), (3, 'gold'), (4, 'silver'), (5, 'snapshot'),
        (6, 'gold')
), updates(table_name, updated_by) AS (
    VALUES ('bronze_customers', 1), ('bronze_products', 1), ('bronze_orders', 1),
        ('bronze_currency', 1), ('silver_orders', 2), ('gold_fct_order_items', 3),
        ('silver_customers', 4), ('silver_products', 4), ('snap_customers', 5),
        ('snap_products', 5), ('gold_dim_customer', 6), ('gold_dim_product', 6)
), stored(table_name, day) AS (
    SELECT 'bronze_customers', _ingested_at FROM customer_loads
    UNION ALL SELECT 'bronze_products', _ingested_at FROM product_loads
    UNION ALL SELECT 'bronze_orders', TIMESTAMP '2026-01-02' FROM ingest_orders_json
    UNION ALL SELECT 'bronze_currency', day FROM rates_by_load_day
    UNION ALL SELECT 'silver_customers', seen_at FROM customer_extracts
    UNION ALL SELECT 'silver_products', seen_at FROM product_extracts
    UNION ALL SELECT unnest(['silver_orders', 'gold_fct_order_items']), day
    FROM silver_orders JOIN load_days ON order_date <= day
    UNION ALL SELECT unnest(['snap_customers', 'gold_dim_customer']), day
    FROM dim_customer JOIN load_days ON valid_from <= day
    UNION ALL SELECT unnest(['snap_products', 'gold_dim_product']), day
    FROM dim_product JOIN load_days ON valid_from <= day
)
SELECT call_number, selection, updates.table_name, count(day) AS row_count
FROM calls CROSS JOIN updates
LEFT JOIN stored ON stored.table_name = updates.table_name
    AND day = if(call_number < updated_by, DATE '2026-01-01', DATE '2026-01-02')
GROUP BY ALL
