-- The walks from each last negative comment up through negative parents, of three comments or more.
-- uses: reply_pairs
WITH RECURSIVE links AS (
    SELECT * FROM reply_pairs WHERE sentiment_label = 'negative' AND parent_sentiment = 'negative'
), walk AS (
    SELECT platform_id, comment_id AS last_id, post_id, comment_id, author, 1 AS place
    FROM links l
    WHERE NOT EXISTS (SELECT 1 FROM links r WHERE r.platform_id = l.platform_id AND r.parent_id = l.comment_id)
    UNION ALL
    SELECT platform_id, last_id, w.post_id, parent_id, parent_author, place + 1
    FROM walk w JOIN links USING (platform_id, comment_id)
)
SELECT platform_id, last_id, post_id, arg_max(comment_id, place) AS first_id, max(place) AS chain_length,
    count(DISTINCT author) AS authors
FROM walk
GROUP BY ALL
HAVING chain_length >= 3
