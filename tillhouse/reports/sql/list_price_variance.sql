-- uses: fact_amounts fact_version_keys
SELECT order_month, category, count(*) AS line_count,
    count(*) FILTER (unit_price_azn < list_price * 0.9) AS discounted_lines,
    sum(quantity * list_price) AS list_amount_azn, sum(amount) AS charged_amount_azn,
    charged_amount_azn - list_amount_azn AS variance_azn
FROM fact_amounts
JOIN fact_version_keys USING (order_item_key)
JOIN (
    SELECT product_sk, category,
        try_cast(round(unit_price::DECIMAL(20, 2) * if(currency_code = 'AZN', 1, rate_to_azn), 2)
            AS DECIMAL(18, 2))::DECIMAL(28, 2) AS list_price
    FROM dim_product LEFT JOIN ingest_currency_rates USING (currency_code)
) USING (product_sk)
WHERE list_price IS NOT NULL AND amount IS NOT NULL
GROUP BY order_month, category
