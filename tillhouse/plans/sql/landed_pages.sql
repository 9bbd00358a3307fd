-- The pages of the landed order files, each named after the day on which it landed.
SELECT row_number() OVER (ORDER BY feed_id, place) AS page_id, file_name, feed_id, body
FROM (
    SELECT landed_on::VARCHAR AS file_name, file_id AS feed_id, unnest(pages)::VARCHAR AS body,
        generate_subscripts(pages, 1) AS place
    FROM (
        SELECT landed_on, file_id, json_extract(try_cast(body AS JSON), '$.pages[*]') AS pages
        FROM landing_files WHERE file_name = 'orders.json'
    )
)
