-- uses: customer_extracts
SELECT * RENAME (seen_at AS valid_from),
    lead(seen_at) OVER (PARTITION BY customer_id ORDER BY seen_at) AS valid_to
FROM (
    SELECT *
    FROM customer_extracts
    QUALIFY [customer_name, country_code, customer_segment] IS DISTINCT FROM
        lag([customer_name, country_code, customer_segment])
            OVER (PARTITION BY customer_id ORDER BY seen_at)
)
