-- uses: judged_feed_orders
SELECT page_id, order_pos, order_id, order_ts, reason
FROM judged_feed_orders
WHERE reason IS NOT NULL
