-- uses: silver_customers dim_customer
WITH bronze AS (
    SELECT left(trim(customer_id, ' '), 50) AS customer_id, full_name, _ingested_at
    FROM customer_loads
), names(table_name, customer_id, name) AS (
    SELECT 'bronze_customers', customer_id, full_name FROM bronze
    UNION ALL SELECT 'silver_customers', customer_id, customer_name FROM silver_customers
    UNION ALL SELECT 'snap_customers', customer_id, customer_name FROM snapshot_customers
    UNION ALL SELECT 'gold_dim_customer', customer_id, customer_name FROM dim_customer
), ids AS (
    SELECT customer_id, max(_ingested_at) < (SELECT max(_ingested_at) FROM bronze) AS departed
    FROM bronze GROUP BY customer_id
)
SELECT table_name, customer_id, departed, count(*) AS row_count,
    count(name) FILTER (NOT departed) AS named_rows
FROM names JOIN ids USING (customer_id)
GROUP BY ALL
