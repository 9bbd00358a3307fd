-- Each product load cleaned alone.
-- uses: ranked_product_rows
SELECT product_id, product_name, category, unit_price, currency_code, bronze_ingested_at AS seen_at
FROM ranked_product_rows
WHERE load_rank = 1 AND NOT unreadable AND product_id IS NOT NULL AND unit_price > 0
