-- One rate per usable document and cleaned currency code.
SELECT *,
    try_cast(if(rate_from_azn > 0, round_even(1 / rate_from_azn, 6), 0) AS DECIMAL(18, 6))
        AS rate_to_azn
FROM (
    SELECT fetched_at,
        upper(regexp_replace(entry.key, '^\s+|\s+$', '', 'g')) AS currency_code,
        max(entry.value) AS rate_from_azn
    FROM (
        SELECT fetched_at,
            unnest(map_entries(try((body -> '$.rates')::MAP(VARCHAR, DOUBLE)))) AS entry
        FROM rate_documents
    )
    WHERE entry.value IS NOT NULL
    GROUP BY ALL
)
