-- uses: product_extracts
SELECT * RENAME (seen_at AS valid_from),
    lead(seen_at) OVER (PARTITION BY product_id ORDER BY seen_at) AS valid_to
FROM (
    SELECT *
    FROM product_extracts
    QUALIFY [product_name, category, unit_price::VARCHAR, currency_code] IS DISTINCT FROM
        lag([product_name, category, unit_price::VARCHAR, currency_code])
            OVER (PARTITION BY product_id ORDER BY seen_at)
)
