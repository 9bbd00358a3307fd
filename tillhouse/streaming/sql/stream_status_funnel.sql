-- uses: order_loads=topic_order_rows order_status_funnel
SELECT * FROM order_status_funnel
