-- The first 100 replies of the last successful response for each run and thread.
SELECT run_at, thread_id, items[1:100] AS replies
FROM youtube_replies
WHERE error_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY run_at, thread_id ORDER BY response_id DESC) = 1
