-- Post records from the first page of each YouTube search.
-- uses: videos_of_the_day
SELECT response_id, item_pos, run_at, run_kind, post_id, title, body,
    'https://www.youtube.com/watch?v=' || post_id AS url, created_at, CAST(0 AS BIGINT) AS score
FROM videos_of_the_day
WHERE page_no = 0
