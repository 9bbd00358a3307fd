-- uses: labelled_fact order_calendar
WITH daily AS (
    SELECT grid.country_code, grid.order_date, coalesce(sum(amount), 0) AS revenue_azn
    FROM (
        SELECT country_code, unnest((SELECT list(order_date) FROM order_calendar)) AS order_date
        FROM (SELECT DISTINCT country_code FROM labelled_fact)
    ) AS grid
    LEFT JOIN labelled_fact AS line
        ON line.order_date = grid.order_date
        AND line.country_code IS NOT DISTINCT FROM grid.country_code
    GROUP BY ALL
)
SELECT *,
    sum(revenue_azn) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS trailing_week_azn,
    sum(revenue_azn) OVER (PARTITION BY country_code, last_day(order_date) ORDER BY order_date)
        AS month_to_date_azn,
    sum(revenue_azn) OVER (
        series RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING
    ) AS week_before_azn
FROM daily
WINDOW series AS (PARTITION BY country_code ORDER BY order_date)
