-- Every CSV record that fits its header, with null markers turned into null.
-- uses: csv_records
SELECT delivered_on, file_name, header,
    [
        if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
            NULL, field)
        FOR field IN fields
    ] AS fields
FROM (SELECT * EXCLUDE (records), unnest(records) AS fields FROM csv_records)
WHERE len(fields) <= len(header)
