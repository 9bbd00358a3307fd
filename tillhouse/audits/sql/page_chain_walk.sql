-- uses: walked_pages
SELECT page_id, fetched.feed_id, fetched.page,
    CASE
        WHEN fetched.page IS NULL THEN 'unreadable'
        WHEN walked.page IS NULL THEN 'repeat'
        WHEN hop IS NULL THEN 'unreached'
        ELSE 'reached'
    END AS page_role,
    hop
FROM parsed_pages AS fetched LEFT JOIN walked_pages AS walked USING (page_id)
