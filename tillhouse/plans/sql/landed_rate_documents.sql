-- The landed rate files, fetched in the order in which they landed.
SELECT landed_on + to_microseconds(rank() OVER (ORDER BY file_id)) AS fetched_at, body
FROM landing_files WHERE file_name = 'rates.json'
