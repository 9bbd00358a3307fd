-- Every archived order row, with the reason for rejecting it or null.
SELECT *,
    CASE
        WHEN order_id IS NULL THEN 'missing_order_id'
        WHEN customer_id IS NULL THEN 'missing_customer_id'
        WHEN product_id IS NULL THEN 'missing_product_id'
        WHEN currency IS NULL THEN 'missing_currency'
        WHEN quantity IS NULL OR quantity NOT BETWEEN 1 AND 2147483647 THEN 'bad_quantity'
        WHEN unit_price IS NULL OR isnan(unit_price) OR unit_price <= 0 OR unit_price >= 1e16
            THEN 'bad_price'
        WHEN try_cast(order_ts AS TIMESTAMP) IS NULL OR order_ts LIKE '0000%'
            OR NOT regexp_full_match(order_ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2} *')
            THEN 'bad_time'
    END AS reason
FROM order_loads
