-- The fact has distinct keys and no null ids by construction, so only two tests can fail.
-- uses: fact_order_items dim_customer accepted_statuses
SELECT 'relationships' AS test_name, 'customer_id' AS column_name, customer_id AS bad_value,
    count(*) AS row_count
FROM fact_order_items ANTI JOIN dim_customer USING (customer_id)
GROUP BY ALL
UNION ALL
SELECT 'accepted_values', 'order_status', order_status, count(*)
FROM fact_order_items
WHERE order_status NOT IN (FROM accepted_statuses)
GROUP BY ALL
