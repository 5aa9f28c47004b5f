-- The users and seconds that are still in use once the content that was removed at the source is erased.
-- uses: current_posts, current_comments, load_posts, loaded_comments
WITH removed_posts AS (SELECT * FROM current_posts WHERE body IN ('[removed]', '[deleted]')),
removed_comments AS (SELECT * FROM current_comments WHERE body IN ('[removed]', '[deleted]')),
comments_left AS (
    SELECT * FROM loaded_comments
    ANTI JOIN removed_posts USING (platform_id, post_id)
    ANTI JOIN removed_comments USING (platform_id, comment_id)
),
seconds_left AS (
    SELECT time_id FROM comments_left
    UNION
    SELECT load_posts.time_id FROM load_posts ANTI JOIN removed_posts USING (platform_id, post_id)
)
SELECT 'user_dim' AS table_name, username, platform_id, max(version) AS instant
FROM comments_left WHERE username IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'time_dim', NULL, NULL, to_timestamp(time_id) FROM seconds_left
