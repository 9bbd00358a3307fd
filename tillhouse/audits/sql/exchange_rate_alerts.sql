-- uses: document_rates silver_orders
WITH quotes AS (
    SELECT currency_code, fetched_at::DATE AS quoted_on, rate_to_azn
    FROM document_rates
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY currency_code, fetched_at::DATE)
), windows AS (
    SELECT *,
        list_sort(list(rate_to_azn::DECIMAL(24, 6)) FILTER (rate_to_azn IS NOT NULL) OVER (
            PARTITION BY currency_code ORDER BY quoted_on ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )) AS earlier
    FROM quotes
), compared AS (
    SELECT *,
        (earlier[(len(earlier) + 1) // 2] + earlier[len(earlier) // 2 + 1]) * 0.5 AS usual_rate
    FROM windows
), priced AS (
    SELECT quotes.currency_code, quoted_on, count(*) AS line_count
    FROM silver_orders AS line
    ASOF JOIN quotes ON line.currency_code = quotes.currency_code AND order_date >= quoted_on
    WHERE line.currency_code <> 'AZN'
    GROUP BY ALL
)
SELECT currency_code, quoted_on, rate_to_azn, usual_rate,
    CASE
        WHEN coalesce(rate_to_azn, 0) = 0 THEN 'no_rate'
        WHEN abs(rate_to_azn - usual_rate)::DECIMAL(38, 6) * 4 > usual_rate THEN 'jump'
        ELSE 'ok'
    END AS alert,
    coalesce(line_count, 0) AS line_count
FROM compared LEFT JOIN priced USING (currency_code, quoted_on)
