-- uses: order_loads=topic_order_rows labelled_fact
SELECT * EXCLUDE (order_month, amount, customer_name, customer_segment, product_name)
FROM labelled_fact
