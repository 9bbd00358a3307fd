-- Each feed followed one link at a time, for at most as many hops as it has pages.
-- uses: parsed_pages
WITH RECURSIVE standing AS MATERIALIZED (
    SELECT page_id, feed_id, page, next_page, coalesce(len(data), 0) AS orders,
        count(*) OVER (PARTITION BY feed_id) AS pages
    FROM parsed_pages
    WHERE page IS NOT NULL
    QUALIFY page_id = min(page_id) OVER (PARTITION BY feed_id, page)
), walk AS (
    SELECT feed_id, page_id, next_page, 1::BIGINT AS hop FROM standing WHERE page = 1
    UNION ALL
    SELECT standing.feed_id, standing.page_id, standing.next_page, hop + 1
    FROM walk JOIN standing ON standing.feed_id = walk.feed_id AND standing.page = walk.next_page
    WHERE hop < pages
)
SELECT * FROM standing LEFT JOIN (SELECT page_id, min(hop) AS hop FROM walk GROUP BY ALL)
    USING (page_id)
