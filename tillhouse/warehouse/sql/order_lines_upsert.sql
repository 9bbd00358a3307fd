-- uses: valid_order_lines
SELECT DISTINCT ON (order_id, product_id) *
FROM valid_order_lines
ORDER BY loaded_at DESC, order_ts DESC, order_item_key DESC, order_status NULLS LAST
