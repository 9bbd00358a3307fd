-- Every archived order row with the day that its time begins with, or null.
SELECT
    if(regexp_matches(order_ts, '^\d{4}-\d\d-\d\d') AND order_ts NOT LIKE '0000%',
        try_cast(left(order_ts, 10) AS DATE), NULL) AS order_date,
    *
FROM order_loads
