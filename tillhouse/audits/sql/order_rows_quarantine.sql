-- uses: judged_order_rows
SELECT * EXCLUDE (_source_name) FROM judged_order_rows WHERE reason IS NOT NULL
