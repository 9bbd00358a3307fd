-- uses: daily_customer_rows
SELECT * FROM main.customer_loads WHERE _ingested_at < '2026-01-01'
UNION ALL BY NAME
SELECT * FROM daily_customer_rows WHERE _ingested_at = '2026-01-01'
