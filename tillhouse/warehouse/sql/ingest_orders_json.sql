-- uses: judged_feed_orders
SELECT file_name AS _source_name, order_id, customer_id, order_ts, status, currency,
    unnest(if(len(items) = 0, [NULL], items), max_depth := 2)
FROM judged_feed_orders
WHERE reason IS NULL
