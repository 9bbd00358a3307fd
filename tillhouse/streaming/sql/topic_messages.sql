-- Each distinct message with its order's fields, which are null unless it is readable.
SELECT * EXCLUDE (parsed), parsed.*, upper(trim(parsed.status, ' ')) AS order_status,
    coalesce(try(json_type(message_value)) = 'OBJECT', false) AS readable
FROM (
    SELECT *,
        try(from_json(message_value, '{
            "order_id": "VARCHAR", "customer_id": "VARCHAR", "order_ts": "VARCHAR",
            "status": "VARCHAR", "currency": "VARCHAR",
            "items": [{"product_id": "VARCHAR", "quantity": "BIGINT", "unit_price": "DOUBLE"}]
        }')) AS parsed
    FROM (SELECT *, count(*) AS deliveries FROM order_messages GROUP BY ALL)
)
