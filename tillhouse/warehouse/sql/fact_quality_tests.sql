-- uses: fact_order_items dim_customer accepted_statuses
SELECT test_name, column_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM (
    SELECT
        unnest(['unique', 'not_null', 'not_null', 'not_null', 'relationships', 'accepted_values'])
            AS test_name,
        unnest(['order_item_key', 'order_item_key', 'order_id', 'customer_id', 'customer_id',
            'order_status']) AS column_name,
        unnest([
            count(DISTINCT order_item_key) FILTER (copies > 1),
            count(*) - count(order_item_key),
            count(*) - count(order_id),
            count(*) - count(customer_id),
            count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customer)),
            count(DISTINCT order_status) FILTER (order_status NOT IN (FROM accepted_statuses))
        ]) AS failures
    FROM (SELECT *, count(*) OVER (PARTITION BY order_item_key) AS copies FROM fact_order_items)
)
