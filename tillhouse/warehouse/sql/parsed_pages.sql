-- Every fetched page with its fields; the page number is null if it is unreadable.
SELECT page_id, feed_id, file_name, body, parsed.page, parsed.next_page, parsed.data
FROM (
    SELECT *,
        try(from_json(body, '{"page": "BIGINT", "next_page": "BIGINT", "data": [{
            "order_id": "VARCHAR", "customer_id": "VARCHAR", "order_ts": "VARCHAR",
            "status": "VARCHAR", "currency": "VARCHAR",
            "items": [{"product_id": "VARCHAR", "quantity": "BIGINT", "unit_price": "DOUBLE"}]
        }]}')) AS parsed
    FROM order_pages
)
