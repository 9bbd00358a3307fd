-- uses: ranked_product_rows
SELECT * EXCLUDE (unreadable, overall_rank, load_rank)
FROM ranked_product_rows
WHERE overall_rank = 1 AND NOT unreadable AND product_id IS NOT NULL AND unit_price > 0
