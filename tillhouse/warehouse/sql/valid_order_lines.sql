-- The valid order rows in their silver form, repeats included.
-- uses: judged_order_rows
SELECT
    md5(concat_ws('-', trim(order_id, ' '), trim(customer_id, ' '), trim(order_ts, ' '),
        coalesce(trim(status, ' '), ''), trim(currency, ' '), trim(product_id, ' '),
        quantity, price_text)) AS order_item_key,
    left(trim(order_id, ' '), 50) AS order_id,
    left(trim(customer_id, ' '), 50) AS customer_id,
    left(trim(product_id, ' '), 50) AS product_id,
    order_ts::TIMESTAMP::DATE AS order_date,
    order_ts::TIMESTAMP AS order_ts,
    upper(trim(status, ' ')) AS order_status,
    upper(trim(currency, ' ')) AS currency_code,
    quantity::INTEGER AS quantity,
    price_text::DECIMAL(18, 2) AS unit_price,
    _ingested_at AS loaded_at
FROM (
    SELECT *,
        rtrim(rtrim(if(unit_price < 1e-4, unit_price::VARCHAR::DECIMAL(38, 37)::VARCHAR,
            unit_price::VARCHAR), '0'), '.') AS price_text
    FROM judged_order_rows
    WHERE reason IS NULL
)
