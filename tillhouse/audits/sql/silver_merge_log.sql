-- uses: valid_order_lines
SELECT merged_at AS loaded_at, order_date,
    count(*) FILTER (sent AND NOT stored) AS inserted,
        count(*) FILTER (sent AND stored) AS replaced,
    count(*) FILTER (NOT sent) AS retained, count(*) AS rows_after
FROM (
    SELECT merged_at, order_date, order_item_key,
        bool_or(loaded_at = merged_at) AS sent, bool_or(loaded_at < merged_at) AS stored
    FROM valid_order_lines
    JOIN (SELECT DISTINCT loaded_at AS merged_at, order_date FROM valid_order_lines)
        USING (order_date)
    WHERE loaded_at <= merged_at
    GROUP BY ALL
)
GROUP BY merged_at, order_date
