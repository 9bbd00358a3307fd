-- uses: dated_order_rows
SELECT *
FROM dated_order_rows
WHERE order_date IS NOT NULL
QUALIFY _ingested_at = max(_ingested_at) OVER (PARTITION BY order_date)
