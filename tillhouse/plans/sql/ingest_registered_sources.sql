-- uses: daily_csv_rows ingest_orders_json
SELECT target_table, file_type,
    CASE
        WHEN file_type NOT IN ('csv', 'json') THEN 'unknown_type'
        WHEN row_count IS NULL THEN 'missing'
        ELSE 'loaded'
    END AS outcome,
    row_count
FROM source_registry
LEFT JOIN (
    SELECT file_type, file_name, sum(stored)::BIGINT AS row_count
    FROM (
        SELECT 'csv' AS file_type, file_name, 0 AS stored
        FROM csv_files WHERE delivered_on <= '2026-01-05'
        UNION ALL SELECT 'csv', file_name, 1 FROM daily_csv_rows WHERE day = '2026-01-05'
        UNION ALL SELECT 'json', file_name, 0 FROM order_pages
        UNION ALL SELECT 'json', _source_name, 1
        FROM ingest_orders_json WHERE order_ts LIKE '2026-01-05%'
    )
    GROUP BY ALL
) USING (file_type, file_name)
