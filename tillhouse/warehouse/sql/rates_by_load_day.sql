-- For each day, the rates of the newest usable document up to its end.
-- uses: document_rates load_days
SELECT * EXCLUDE (fetched_at)
FROM document_rates JOIN load_days ON fetched_at::DATE <= day
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY day)
