-- uses: topic_messages
SELECT message_key, produced_at AS updated_at, trim(customer_id, ' ') AS customer_id, order_status,
    upper(trim(currency, ' ')) AS currency_code, len(items)::INTEGER AS item_count
FROM topic_messages
WHERE message_key IS NOT NULL AND (readable OR message_value IS NULL)
QUALIFY readable AND 1 = row_number()
    OVER (PARTITION BY message_key ORDER BY produced_at DESC, topic_partition DESC,
        topic_offset DESC)
