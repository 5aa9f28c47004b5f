-- The posts that a load of the runs of every kind stores, in the shape of stored items.
-- uses: reddit_sightings, youtube_videos_extract
WITH sightings AS (
    SELECT 1 AS platform_id, * FROM reddit_sightings
    UNION ALL BY NAME
    SELECT 2 AS platform_id, * FROM youtube_videos_extract
)
SELECT 'post' AS item_kind, platform_id, run_at AS version, post_id AS item_id, post_id, title AS content,
    score AS engagement_score, CAST(epoch(created_at) AS BIGINT) AS time_id,
    dayname(created_at AT TIME ZONE 'UTC') AS day_of_week
FROM sightings
QUALIFY row_number() OVER (PARTITION BY platform_id, run_at, post_id ORDER BY fetched_at, response_id, item_pos) = 1
