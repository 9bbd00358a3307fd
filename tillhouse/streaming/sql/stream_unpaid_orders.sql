-- uses: topic_messages
SELECT message_key,
    min(produced_at) FILTER (order_status = 'CREATED') AS created_at,
    min(produced_at) FILTER (order_status IN ('PAID', 'CANCELLED')) AS settled_at
FROM topic_messages
WHERE message_key IS NOT NULL
GROUP BY message_key
HAVING created_at + INTERVAL 60 MINUTE
    < least(settled_at, (SELECT max(produced_at) FROM order_messages))
