-- uses: valid_order_lines
SELECT order_date, delay_days, count(*) AS order_count,
    (((sum(count(*)) OVER (one_day ORDER BY delay_days) * 20000 + sum(count(*)) OVER one_day)
        // (2 * sum(count(*)) OVER one_day))::INTEGER * 0.01)::DECIMAL(5, 2) AS complete_pct
FROM (
    SELECT order_id, order_date, (min(loaded_at)::DATE - order_date)::INTEGER AS delay_days
    FROM valid_order_lines
    GROUP BY order_id, order_date
)
GROUP BY order_date, delay_days
WINDOW one_day AS (PARTITION BY order_date)
