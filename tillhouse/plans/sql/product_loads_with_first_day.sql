-- uses: daily_product_rows
SELECT * FROM main.product_loads WHERE _ingested_at < '2026-01-01'
UNION ALL BY NAME
SELECT * FROM daily_product_rows WHERE _ingested_at = '2026-01-01'
