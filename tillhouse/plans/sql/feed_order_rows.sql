-- The feed's bronze lines, shaped like archived loads.
-- uses: ingest_orders_json
SELECT *, NULL::TIMESTAMP AS _ingested_at FROM ingest_orders_json
