-- uses: fact_order_items dim_customer accepted_statuses
SELECT *, failing_count * 10 <= line_count AS published,
    if(published, line_count, 0) AS published_rows
FROM (
    SELECT order_date, count(*) AS line_count,
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customer)
            OR order_status NOT IN (FROM accepted_statuses)) AS failing_count
    FROM fact_order_items
    GROUP BY order_date
)
