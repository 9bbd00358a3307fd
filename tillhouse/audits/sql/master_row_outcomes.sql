-- uses: ranked_customer_rows ranked_product_rows
SELECT entity, bronze_ingested_at AS loaded_at,
    CASE
        WHEN unreadable THEN 'unreadable'
        WHEN coalesce(customer_id, product_id) IS NULL THEN 'missing_id'
        WHEN load_rank > 1 THEN 'outranked'
        WHEN entity = 'product' AND coalesce(unit_price, 0) <= 0 THEN 'bad_price'
        ELSE 'kept'
    END AS outcome,
    count(*) AS row_count
FROM (
    SELECT 'customer' AS entity, * FROM ranked_customer_rows
    UNION ALL BY NAME
    SELECT 'product' AS entity, * FROM ranked_product_rows
)
GROUP BY ALL
