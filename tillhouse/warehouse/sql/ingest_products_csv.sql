-- uses: daily_product_rows
SELECT * EXCLUDE (_ingested_at) FROM daily_product_rows WHERE _ingested_at = '2026-01-05'
