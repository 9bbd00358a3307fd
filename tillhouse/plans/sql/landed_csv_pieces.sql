-- The landed CSV files, shaped like collected pieces.
SELECT file_id AS piece_id, landed_on AS delivered_on, file_name, body
FROM landing_files WHERE file_name IN ('customers.csv', 'products.csv')
