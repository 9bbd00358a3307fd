-- uses: customer_extracts
WITH carried AS (
    SELECT * EXCLUDE (seen_at, next_at), next_at AS seen_at, true AS was
    FROM customer_extracts
    JOIN (
        SELECT _ingested_at AS seen_at, lead(_ingested_at) OVER (ORDER BY _ingested_at) AS next_at
        FROM customer_loads
        GROUP BY _ingested_at
    ) USING (seen_at)
    WHERE next_at IS NOT NULL
)
SELECT customer_id, seen_at AS changed_at,
    CASE WHEN was IS NULL THEN 'insert' WHEN stays IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    o.customer_name AS old_name, o.country_code AS old_country_code,
        o.customer_segment AS old_segment,
    n.customer_name AS new_name, n.country_code AS new_country_code,
        n.customer_segment AS new_segment
FROM carried AS o
FULL JOIN (SELECT *, true AS stays FROM customer_extracts) AS n USING (customer_id, seen_at)
WHERE change_type <> 'update'
    OR [old_name, old_country_code, old_segment]
        IS DISTINCT FROM [new_name, new_country_code, new_segment]
