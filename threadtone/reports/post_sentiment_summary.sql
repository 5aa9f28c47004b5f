-- The discussion of each current post.
-- uses: current_posts, labelled_comments
SELECT platform_id, post_id, title, count(comment_id) AS comments, count(*) FILTER (polarity = -1) AS negative,
    count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity = 1) AS positive,
    avg(polarity) AS net_sentiment, count(DISTINCT author) AS authors, max(depth) AS max_depth,
    max(c.created_at) AS last_comment_at
FROM current_posts LEFT JOIN labelled_comments c USING (platform_id, post_id)
GROUP BY ALL
