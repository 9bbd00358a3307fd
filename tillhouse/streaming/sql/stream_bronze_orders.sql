-- uses: topic_messages
SELECT topic_partition, topic_offset, item_pos::INTEGER AS item_pos, produced_at,
    order_id, customer_id, order_ts, status, currency, unnest(items[item_pos])
FROM (
    SELECT *, unnest(generate_series(least(1, len(items)), len(items))) AS item_pos
    FROM topic_messages
    WHERE items IS NOT NULL
)
