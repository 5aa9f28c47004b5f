-- Who answers whom.
-- uses: reply_pairs
WITH edges AS (
    SELECT platform_id, author AS from_author, parent_author AS to_author, count(*) AS replies,
        count(DISTINCT post_id) AS posts, max(created_at) AS last_reply_at
    FROM reply_pairs
    WHERE author <> parent_author
    GROUP BY ALL
)
SELECT e.*, b.replies IS NOT NULL AS is_mutual
FROM edges e
LEFT JOIN edges b ON b.platform_id = e.platform_id AND b.from_author = e.to_author AND b.to_author = e.from_author
