-- What the warehouse holds once the posts and comments that were removed at the source are erased.
-- uses: current_posts, current_comments, load_posts, loaded_comments
WITH removed_posts AS (SELECT * FROM current_posts WHERE body IN ('[removed]', '[deleted]')),
removed_comments AS (SELECT * FROM current_comments WHERE body IN ('[removed]', '[deleted]')),
comments_left AS (
    SELECT * FROM loaded_comments
    ANTI JOIN removed_posts USING (platform_id, post_id)
    ANTI JOIN removed_comments USING (platform_id, comment_id)
)
SELECT 'post_dim' AS table_name, platform_id, post_id AS item_id, count(*) AS stored_rows
FROM load_posts ANTI JOIN removed_posts USING (platform_id, post_id)
GROUP BY ALL
UNION ALL
SELECT 'comment_dim', platform_id, comment_id, count(*) FROM comments_left GROUP BY ALL
UNION ALL
SELECT 'sentiment_fact', platform_id, comment_id, count(*) FROM comments_left GROUP BY ALL
UNION ALL
SELECT DISTINCT 'user_dim', platform_id, username, NULL FROM comments_left WHERE username IS NOT NULL
