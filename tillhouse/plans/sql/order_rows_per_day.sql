-- What a compacted table of all archived loads must still hold.
-- uses: dated_order_rows
SELECT order_date, count(*) AS row_count, count(DISTINCT _ingested_at) AS load_count,
    count(DISTINCT order_id) AS order_count
FROM dated_order_rows
GROUP BY ALL
