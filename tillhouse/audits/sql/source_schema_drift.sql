-- uses: csv_records parsed_pages
WITH readable AS MATERIALIZED (
    SELECT file_name, body FROM parsed_pages WHERE page IS NOT NULL
), objects AS (
    SELECT file_name, 'header' AS field_level, header AS fields FROM csv_records
    UNION ALL
    SELECT file_name, 'order', json_keys(unnest(json_extract(body, '$.data[*]'))) FROM readable
    UNION ALL
    SELECT file_name, 'item', json_keys(unnest(json_extract(body, '$.data[*].items[*]')))
        FROM readable
)
SELECT file_name, field_level, field_name, count(*) AS present_count, object_count
FROM (
    SELECT file_name, field_level, unnest(list_distinct(fields)) AS field_name,
        count(*) OVER (PARTITION BY file_name, field_level) AS object_count
    FROM objects
)
GROUP BY ALL
