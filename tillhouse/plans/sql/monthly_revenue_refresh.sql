-- uses: fact_amounts valid_order_lines
WITH arrived AS (
    SELECT *
    FROM fact_amounts
    JOIN (
        SELECT order_item_key, date_trunc('month', min(loaded_at))::DATE AS arrival
        FROM valid_order_lines GROUP BY ALL
    ) USING (order_item_key)
)
SELECT refresh_month, order_month,
    coalesce(sum(amount), 0) AS total_revenue_azn,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(amount) FILTER (arrival = refresh_month), 0) AS added_revenue_azn
FROM arrived JOIN (SELECT DISTINCT arrival AS refresh_month, order_month FROM arrived)
    USING (order_month)
WHERE arrival <= refresh_month
GROUP BY ALL
