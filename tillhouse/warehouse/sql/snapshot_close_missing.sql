-- Every product gets a row in every load, without a price where the load lacks it.
-- uses: product_extracts
SELECT * RENAME (seen_at AS valid_from),
    lead(seen_at) OVER later AS valid_to,
    CASE
        WHEN lead(unit_price) OVER later IS NOT NULL THEN 'changed'
        WHEN lead(seen_at) OVER later IS NOT NULL THEN 'removed'
    END AS end_reason
FROM (
    SELECT product_id, product_name, category, unit_price, currency_code, seen_at
    FROM (
        SELECT product_id, unnest((SELECT list(DISTINCT _ingested_at) FROM product_loads))
            AS seen_at
        FROM (SELECT DISTINCT product_id FROM product_extracts)
    )
    LEFT JOIN product_extracts USING (product_id, seen_at)
    QUALIFY [product_name, category, unit_price::VARCHAR, currency_code] IS DISTINCT FROM
        lag([product_name, category, unit_price::VARCHAR, currency_code])
            OVER (PARTITION BY product_id ORDER BY seen_at)
)
WINDOW later AS (PARTITION BY product_id ORDER BY seen_at)
QUALIFY unit_price IS NOT NULL
