-- Each day's bronze lines, from the newest order files up to that day.
-- uses: order_pages=landed_pages ingest_orders_json
SELECT *, NULL::TIMESTAMP AS _ingested_at
FROM ingest_orders_json
WHERE _source_name = (
    SELECT max(landed_on)::VARCHAR FROM landing_files
    WHERE file_name = 'orders.json' AND landed_on::VARCHAR <= left(order_ts, 10)
)
