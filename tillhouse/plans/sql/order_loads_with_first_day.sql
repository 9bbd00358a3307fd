-- The feed's rows have no load time.
-- uses: ingest_orders_json
SELECT * FROM main.order_loads
UNION ALL BY NAME
SELECT * FROM ingest_orders_json WHERE order_ts LIKE '2026-01-01%'
