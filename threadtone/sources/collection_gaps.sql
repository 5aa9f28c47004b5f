-- Fetched and unfetched comments per run and post.
-- uses: tree_objects, last_thread_lists, last_reply_lists
WITH per_thread AS (
    SELECT t.run_at, post_id, coalesce(thread.snippet.totalReplyCount, 0) AS stated,
        if(stated > 0, coalesce(len(replies), 0), 0) AS received
    FROM (SELECT run_at, post_id, unnest(threads) AS thread FROM last_thread_lists) t
    LEFT JOIN last_reply_lists r ON r.run_at = t.run_at AND r.thread_id = thread.id
), parts AS (
    SELECT 1 AS platform_id, run_at, post_id, 0 AS fetched, 0 AS unfetched
    FROM reddit_trees
    WHERE error_reason IS NULL AND CASE WHEN json_valid(comments_json) THEN json_type(comments_json) END = 'ARRAY'
    UNION ALL
    SELECT 1, run_at, post_id, if(is_stub, 0, 1),
        if(is_stub AND json_type(node, '$.count') LIKE '%BIGINT', TRY_CAST(node ->> '$.count' AS BIGINT), 0)
    FROM tree_objects
    UNION ALL SELECT 2, run_at, post_id, 0, 0 FROM last_thread_lists
    UNION ALL SELECT 2, run_at, post_id, 1 + received, greatest(stated - received, 0) FROM per_thread
)
SELECT platform_id, run_at, post_id, CAST(sum(fetched) AS BIGINT) AS fetched,
    CAST(sum(unfetched) AS BIGINT) AS unfetched
FROM parts
GROUP BY ALL
