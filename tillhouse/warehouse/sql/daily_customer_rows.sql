-- Bronze customers as each day loads them, timed at that day's midnight.
-- uses: daily_csv_rows
SELECT day::TIMESTAMP AS _ingested_at, file_name AS _source_name,
    fields[list_position(header, 'customer_id')] AS customer_id,
    fields[list_position(header, 'full_name')] AS full_name,
    fields[list_position(header, 'country')] AS country,
    fields[list_position(header, 'segment')] AS segment,
    fields[list_position(header, 'signup_date')] AS signup_date
FROM daily_csv_rows
WHERE file_name = 'customers.csv'
