-- The units sold on each forecast day, and the daily average of the four weeks before.
-- uses: labelled_fact
SELECT category, day::DATE AS forecast_date,
    coalesce(sum(quantity) FILTER (order_date = day), 0)::BIGINT AS actual_units,
    coalesce(sum(quantity) FILTER (order_date BETWEEN '2025-11-20' AND '2025-12-17'), 0) / 28
        AS baseline_units
FROM labelled_fact, generate_series(DATE '2025-12-18', DATE '2025-12-31', INTERVAL 1 DAY)
    AS days(day)
GROUP BY category, day
HAVING min(order_date) < '2025-12-18'
