-- One valid line per key.
-- uses: valid_order_lines
SELECT * EXCLUDE (loaded_at)
FROM valid_order_lines
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_item_key
    ORDER BY order_status DESC NULLS LAST, order_id DESC, strlen(product_id) DESC
)
