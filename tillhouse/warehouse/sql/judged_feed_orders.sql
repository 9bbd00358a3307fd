-- Every order on a readable page, with the reason why no day loads it or null.
-- uses: parsed_pages page_chain_walk feed_chain_audit load_days
SELECT page_id, file_name, order_pos::INTEGER AS order_pos, entry.*,
    CASE
        WHEN outcome <> 'complete' THEN 'broken_feed'
        WHEN page_role <> 'reached' THEN page_role || '_page'
        WHEN coalesce(left(entry.order_ts, 10), '') NOT IN (SELECT day::VARCHAR FROM load_days)
            THEN 'outside_days'
        WHEN entry.items IS NULL THEN 'no_items'
    END AS reason
FROM (
    SELECT page_id, file_name, unnest(data) AS entry, generate_subscripts(data, 1) AS order_pos
    FROM parsed_pages
    WHERE page IS NOT NULL
)
JOIN page_chain_walk USING (page_id)
JOIN feed_chain_audit USING (feed_id)
