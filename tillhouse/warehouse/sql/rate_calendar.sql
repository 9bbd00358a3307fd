-- uses: document_rates
SELECT DISTINCT ON (currency_code, rate_date)
    currency_code, rate_date, rate_to_azn, (rate_date - fetched_at::DATE)::INTEGER AS age_days
FROM document_rates
JOIN (
    SELECT unnest(generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE,
        INTERVAL 1 DAY))::DATE
        AS rate_date
    FROM document_rates
) ON fetched_at::DATE <= rate_date
ORDER BY fetched_at DESC
