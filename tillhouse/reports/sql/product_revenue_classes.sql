-- uses: fact_amounts
SELECT *, row_number() OVER ranking AS revenue_rank,
    sum(revenue_azn) OVER ranking AS cumulative_azn,
    CASE
        WHEN (cumulative_azn - revenue_azn) * 100 < sum(revenue_azn) OVER () * 80 THEN 'A'
        WHEN (cumulative_azn - revenue_azn) * 100 < sum(revenue_azn) OVER () * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM (SELECT product_id, sum(amount) AS revenue_azn FROM fact_amounts GROUP BY ALL)
WHERE revenue_azn IS NOT NULL
WINDOW ranking AS (ORDER BY revenue_azn DESC, product_id)
