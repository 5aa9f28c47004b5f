-- The posts that the posts-only job stores, with their time.
-- uses: reddit_posts_extract
SELECT post_id, 1 AS platform_id, title, body AS description, url, score AS engagement_score,
    CAST(epoch(created_at) AS BIGINT) AS time_id, dayname(created_at AT TIME ZONE 'UTC') AS day_of_week,
    created_at AS time
FROM reddit_posts_extract
WHERE run_kind = 'posts_only'
