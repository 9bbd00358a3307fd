-- uses: silver_orders bronze_day_replace
WITH survivors AS (
    SELECT *
    FROM valid_order_lines
    SEMI JOIN (SELECT order_date, _ingested_at AS loaded_at FROM bronze_day_replace)
        USING (order_date, loaded_at)
)
SELECT line.*,
    if(EXISTS (FROM survivors WHERE order_id = line.order_id AND order_date = line.order_date),
        'line_superseded', 'order_withdrawn') AS reason
FROM silver_orders AS line ANTI JOIN survivors USING (order_item_key)
