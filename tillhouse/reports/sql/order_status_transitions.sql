-- uses: topic_messages
SELECT from_status, to_status, count(*) AS transition_count,
    avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM (
    SELECT lag(order_status) OVER produced AS from_status, order_status AS to_status,
        epoch_us(produced_at) - epoch_us(lag(produced_at) OVER produced) AS micros
    FROM (
        SELECT *
        FROM topic_messages
        WHERE message_key IS NOT NULL AND order_status IS NOT NULL
        QUALIFY order_status IS DISTINCT FROM lag(order_status)
            OVER (PARTITION BY message_key ORDER BY produced_at, topic_partition, topic_offset)
    )
    WINDOW produced AS (PARTITION BY message_key ORDER BY produced_at, topic_partition,
        topic_offset)
)
WHERE from_status IS NOT NULL
GROUP BY ALL
