-- The topic's lines, shaped like archived loads.
-- uses: stream_bronze_orders
SELECT *, produced_at AS _ingested_at FROM stream_bronze_orders
