-- For each day, the rows of each file's newest delivery up to that day.
-- uses: csv_rows load_days
SELECT *
FROM csv_rows
JOIN (
    SELECT day, file_name, max(delivered_on) AS delivered_on
    FROM csv_files JOIN load_days ON delivered_on <= day
    GROUP BY ALL
) USING (file_name, delivered_on)
