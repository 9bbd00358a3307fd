-- Every customer row cleaned, with its rank among its id's readable rows overall and in its load.
SELECT *,
    row_number() OVER (PARTITION BY customer_id, unreadable, bronze_ingested_at
        ORDER BY overall_rank)
        AS load_rank
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY customer_id, unreadable
            ORDER BY signup_date_ts DESC NULLS FIRST, bronze_ingested_at DESC,
                customer_name DESC NULLS LAST, country_code DESC NULLS LAST,
                customer_segment DESC NULLS LAST
        ) AS overall_rank
    FROM (
        SELECT
            left(trim(customer_id, ' '), 50) AS customer_id,
            trim(full_name, ' ') AS customer_name,
            CASE lower(trim(country, ' '))
                WHEN 'azerbaijan' THEN 'AZ'
                WHEN 'turkey' THEN 'TR'
                WHEN 'russia' THEN 'RU'
                WHEN 'united states' THEN 'US'
                WHEN 'usa' THEN 'US'
                WHEN 'germany' THEN 'DE'
                WHEN 'georgia' THEN 'GE'
                ELSE upper(trim(country, ' '))
            END AS country_code,
            upper(trim(segment, ' ')) AS customer_segment,
            if(regexp_full_match(signup_date, ' *(\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}) *')
                    AND signup_date NOT LIKE '%0000%',
                try_strptime(trim(signup_date, ' '), ['%Y-%m-%d', '%d.%m.%Y']), NULL)
                AS signup_date_ts,
            _ingested_at AS bronze_ingested_at,
            signup_date IS NOT NULL AND signup_date_ts IS NULL AS unreadable,
            country
        FROM customer_loads
    )
)
