-- uses: topic_messages
SELECT topic_partition, sum(deliveries)::BIGINT AS delivery_count, count(*) AS message_count,
    count(*) - count(message_value) AS deletion_count,
    count(message_value) FILTER (NOT readable) AS unreadable_count,
    max(topic_offset) - min(topic_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (produced_at < clock - INTERVAL 10 MINUTE) AS late_count
FROM (
    SELECT *, max(produced_at) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS clock
    FROM topic_messages
)
GROUP BY ALL
