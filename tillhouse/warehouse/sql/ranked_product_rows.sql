-- Every product row cleaned, with its rank among its id's readable rows overall and in its load.
SELECT *,
    row_number() OVER (PARTITION BY product_id, unreadable, bronze_ingested_at
        ORDER BY overall_rank)
        AS load_rank
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY product_id, unreadable
            ORDER BY upper(product_name) IS NOT DISTINCT FROM 'DUPLICATE ROW',
                bronze_ingested_at DESC, product_name DESC NULLS LAST, category DESC NULLS LAST,
                unit_price DESC NULLS LAST, currency_code DESC NULLS LAST
        ) AS overall_rank
    FROM (
        SELECT
            left(trim(product_id, ' '), 50) AS product_id,
            trim(product_name, ' ') AS product_name,
            trim(category, ' ') AS category,
            price AS unit_price,
            upper(trim(currency, ' ')) AS currency_code,
            _ingested_at AS bronze_ingested_at,
            priced.unit_price IS NOT NULL AND price IS NULL AS unreadable
        FROM (
            SELECT *,
                if(regexp_full_match(unit_price, ' *[+-]?\d+(\.\d+)? *'),
                    try_cast(trim(unit_price, ' ') AS DECIMAL(18, 2)), NULL) AS price
            FROM product_loads
        ) AS priced
    )
)
