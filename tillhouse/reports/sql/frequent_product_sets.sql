-- Each step extends every occurrence of a frequent set by each later product of its order.
-- uses: basket_entries
WITH RECURSIVE needed AS (
    SELECT greatest(5, count(DISTINCT order_id) / 5000) FROM basket_entries
), occurrences AS (
    SELECT order_id, [product_id] AS product_ids
    FROM basket_entries
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN basket_entries USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM needed)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY ALL
