-- Bronze products as each day loads them, timed at that day's midnight.
-- uses: daily_csv_rows
SELECT day::TIMESTAMP AS _ingested_at, file_name AS _source_name,
    fields[list_position(header, 'product_id')] AS product_id,
    fields[list_position(header, 'product_name')] AS product_name,
    fields[list_position(header, 'category')] AS category,
    fields[list_position(header, 'unit_price')] AS unit_price,
    fields[list_position(header, 'currency')] AS currency
FROM daily_csv_rows
WHERE file_name = 'products.csv'
