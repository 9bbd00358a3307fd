-- uses: ranked_customer_rows
SELECT * EXCLUDE (unreadable, country, overall_rank, load_rank)
FROM ranked_customer_rows
WHERE overall_rank = 1 AND NOT unreadable AND customer_id IS NOT NULL
