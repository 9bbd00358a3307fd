-- The unquoted fields of every CSV record, beside those of its piece's header.
SELECT piece_id, delivered_on, file_name, records[1] AS header, records[2:] AS records
FROM (
    SELECT *,
        [
            [
                if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            FOR record IN regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
    FROM csv_files
)
