-- uses: fact_order_items accepted_statuses
SELECT column_name, bad_value, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (
    SELECT 'order_status' AS column_name, order_status AS bad_value, order_id, order_date
    FROM fact_order_items
    WHERE order_status NOT IN (FROM accepted_statuses)
    UNION ALL
    SELECT 'currency_code', currency_code, order_id, order_date
    FROM fact_order_items
    WHERE currency_code <> 'AZN'
        AND currency_code NOT IN (SELECT currency_code FROM ingest_currency_rates
            WHERE rate_to_azn > 0)
)
GROUP BY ALL
