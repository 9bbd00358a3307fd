-- uses: walked_pages
SELECT feed_id,
    CASE
        WHEN last_page IS NULL THEN 'no_first_page'
        WHEN bad_link IS NULL THEN 'complete'
        WHEN list_contains(visited, bad_link) THEN 'cycle'
        ELSE 'dangling'
    END AS outcome,
    last_page, bad_link, coalesce(len(visited), 0) AS pages_reached,
    fetched - pages_reached AS pages_ignored, coalesce(orders, 0)::BIGINT AS orders_reached
FROM (SELECT feed_id, count(*) AS fetched FROM order_pages GROUP BY ALL)
LEFT JOIN (
    SELECT feed_id, list(page) AS visited, arg_max(page, hop) AS last_page,
        arg_max_null(next_page, hop) AS bad_link, sum(orders) AS orders
    FROM walked_pages
    WHERE hop IS NOT NULL
    GROUP BY ALL
) USING (feed_id)
