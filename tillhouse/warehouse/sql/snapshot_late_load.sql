-- uses: customer_extracts snapshot_customers
WITH earlier AS (
    SELECT * RENAME (seen_at AS valid_from),
        lead(seen_at) OVER (PARTITION BY customer_id ORDER BY seen_at) AS valid_to
    FROM (
        SELECT *
        FROM customer_extracts
        WHERE seen_at IS DISTINCT FROM
            (SELECT DISTINCT _ingested_at FROM customer_loads ORDER BY 1 DESC LIMIT 1 OFFSET 1)
        QUALIFY [customer_name, country_code, customer_segment] IS DISTINCT FROM
            lag([customer_name, country_code, customer_segment])
                OVER (PARTITION BY customer_id ORDER BY seen_at)
    )
)
SELECT *, 'added' AS repair FROM snapshot_customers ANTI JOIN earlier
    USING (customer_id, valid_from)
UNION ALL
SELECT *, 'removed' FROM earlier ANTI JOIN snapshot_customers USING (customer_id, valid_from)
UNION ALL
SELECT repaired.*, 'end_moved'
FROM snapshot_customers AS repaired JOIN earlier USING (customer_id, valid_from)
WHERE repaired.valid_to IS DISTINCT FROM earlier.valid_to
