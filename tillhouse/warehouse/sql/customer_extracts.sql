-- Each customer load cleaned alone.
-- uses: ranked_customer_rows
SELECT customer_id, customer_name, country_code, customer_segment, bronze_ingested_at AS seen_at
FROM ranked_customer_rows
WHERE load_rank = 1 AND NOT unreadable AND customer_id IS NOT NULL
