-- Aggregating before unpivoting gives an empty table its rows too.
SELECT table_name, column_name, coalesce(len(texts), 0) AS row_count,
    coalesce(len(texts) - list_count(texts), 0) AS null_count,
    coalesce(len([text FOR text IN texts IF trim(text, ' ') = '']), 0) AS blank_count,
    coalesce(len([text FOR text IN texts IF trim(text, ' ') <> text]), 0) AS padded_count,
    coalesce(len(list_distinct(texts)), 0) AS distinct_count,
    coalesce(len(list_distinct([upper(trim(text, ' ')) FOR text IN texts])), 0)
        AS clean_distinct_count,
    list_max([length(text) FOR text IN texts])::INTEGER AS max_length
FROM (
    SELECT 'order_loads' AS table_name, column_name, texts
    FROM (SELECT list(COLUMNS(*)) FROM order_loads) UNPIVOT INCLUDE NULLS
        (texts FOR column_name IN (order_id, customer_id, order_ts, status, currency, product_id))
    UNION ALL
    SELECT 'customer_loads', column_name, texts
    FROM (SELECT list(COLUMNS(*)) FROM customer_loads) UNPIVOT INCLUDE NULLS
        (texts FOR column_name IN (customer_id, full_name, country, segment, signup_date))
    UNION ALL
    SELECT 'product_loads', column_name, texts
    FROM (SELECT list(COLUMNS(*)) FROM product_loads) UNPIVOT INCLUDE NULLS
        (texts FOR column_name IN (product_id, product_name, category, unit_price, currency))
)
