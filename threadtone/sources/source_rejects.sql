-- Failed requests, unreadable reply trees, and items without an id or a valid time.
-- uses: valid_times
WITH responses AS (
    SELECT 'reddit_search' AS feed, response_id, run_at, keyword AS request_key, error_reason,
        [{id: i.id, seconds: i.created_utc, text: CAST(NULL AS VARCHAR)} FOR i IN items] AS items
    FROM reddit_search
    UNION SELECT 'reddit_trees', response_id, run_at, post_id, error_reason, NULL FROM reddit_trees
    UNION SELECT 'youtube_search', response_id, run_at, search_query, error_reason,
        [{id: i.id.videoId, seconds: NULL, text: i.snippet.publishedAt} FOR i IN items]
    FROM youtube_search
    UNION SELECT 'youtube_threads', response_id, run_at, video_id, error_reason,
        [{id: i.id, seconds: NULL, text: i.snippet.topLevelComment.snippet.publishedAt} FOR i IN items]
    FROM youtube_threads
    UNION SELECT 'youtube_replies', response_id, run_at, thread_id, error_reason,
        [{id: i.id, seconds: NULL, text: i.snippet.publishedAt} FOR i IN items]
    FROM youtube_replies
), verdicts AS (
    SELECT feed, response_id, -1 AS item_pos,
        if(error_reason = 'commentsDisabled', 'comments_disabled', 'request_failed') AS reason
    FROM responses
    WHERE error_reason IS NOT NULL
    UNION SELECT 'reddit_trees', response_id, -1, 'bad_payload'
    FROM reddit_trees
    WHERE error_reason IS NULL
        AND CASE WHEN json_valid(comments_json) THEN json_type(comments_json) END IS DISTINCT FROM 'ARRAY'
    UNION SELECT feed, response_id, CAST(item_pos AS INTEGER),
        CASE
            WHEN item.id IS NULL THEN 'missing_id'
            WHEN item.seconds >= 0 AND item.seconds < 253402300800 THEN NULL
            WHEN item.text IN (SELECT text FROM valid_times) THEN NULL
            ELSE 'bad_time'
        END
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_pos FROM responses)
    WHERE error_reason IS NULL
)
SELECT feed, response_id, item_pos, run_at, request_key, reason, error_reason
FROM verdicts JOIN responses USING (feed, response_id)
WHERE reason IS NOT NULL
