-- uses: daily_customer_rows
SELECT * EXCLUDE (_ingested_at) FROM daily_customer_rows WHERE _ingested_at = '2026-01-05'
