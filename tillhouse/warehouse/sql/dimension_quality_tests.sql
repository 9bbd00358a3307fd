-- uses: dim_customer dim_product ingest_currency_rates
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'gold_dim_customer' AS table_name, 'unique' AS test_name,
        'customer_sk' AS column_name, count(*) AS failures
    FROM (SELECT 1 FROM dim_customer GROUP BY customer_sk HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dim_customer', 'unique', 'customer_id', count(*)
    FROM (SELECT 1 FROM dim_customer WHERE is_current GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dim_customer', 'accepted_values', 'country_code', count(DISTINCT country_code)
    FROM dim_customer
    WHERE is_current AND country_code NOT IN ('AZ', 'TR', 'RU', 'US', 'DE', 'GE')
    UNION ALL
    SELECT 'gold_dim_product', 'unique', 'product_sk', count(*)
    FROM (SELECT 1 FROM dim_product GROUP BY product_sk HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dim_product', 'unique', 'product_id', count(*)
    FROM (SELECT 1 FROM dim_product WHERE is_current GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_dim_customer', 'relationships', 'customer_id', count(*)
    FROM dim_customer ANTI JOIN (FROM dim_customer WHERE is_current) USING (customer_id)
    UNION ALL
    SELECT 'gold_dim_product', 'relationships', 'product_id', count(*)
    FROM dim_product ANTI JOIN (FROM dim_product WHERE is_current) USING (product_id)
    UNION ALL
    SELECT 'gold_dim_customer', 'not_blank', 'country_code', count(*)
    FROM dim_customer WHERE is_current AND coalesce(country_code, '') SIMILAR TO '\s*'
    UNION ALL
    SELECT 'gold_dim_product', 'not_blank', 'category', count(*)
    FROM dim_product WHERE is_current AND coalesce(category, '') SIMILAR TO '\s*'
    UNION ALL
    SELECT 'gold_dim_product', 'not_blank', 'currency_code', count(*)
    FROM dim_product WHERE is_current AND coalesce(currency_code, '') SIMILAR TO '\s*'
    UNION ALL
    SELECT 'gold_dim_product', 'relationships', 'currency_code', count(*)
    FROM dim_product
    ANTI JOIN (FROM ingest_currency_rates WHERE rate_to_azn > 0) USING (currency_code)
    WHERE is_current AND currency_code <> 'AZN'
)
