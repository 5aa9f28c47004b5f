-- The first 100 threads of the last successful response for each run and video.
SELECT run_at, video_id AS post_id, items[1:100] AS threads
FROM youtube_threads
WHERE error_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY run_at, video_id ORDER BY response_id DESC) = 1
