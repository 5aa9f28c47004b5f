-- Comment records from YouTube threads and the replies of those that say they have some.
-- uses: last_thread_lists, last_reply_lists, valid_times
WITH listed AS (
    SELECT run_at, post_id, unnest(threads) AS thread, generate_subscripts(threads, 1) - 1 AS thread_pos
    FROM last_thread_lists
), both_levels AS (
    SELECT run_at, post_id, thread_pos, -1 AS reply_pos, thread.id AS comment_id,
        thread.snippet.topLevelComment.snippet AS snippet, 0 AS depth, NULL AS parent_id
    FROM listed
    UNION ALL
    SELECT t.run_at, post_id, thread_pos, generate_subscripts(replies, 1) - 1, unnest(replies).id,
        unnest(replies).snippet, 1, thread_id
    FROM listed t JOIN last_reply_lists r ON r.run_at = t.run_at AND r.thread_id = thread.id
    WHERE thread.snippet.totalReplyCount > 0
)
SELECT run_at, post_id, CAST(thread_pos AS INTEGER) AS thread_pos, CAST(reply_pos AS INTEGER) AS reply_pos, comment_id,
    snippet.authorDisplayName AS author, coalesce(snippet.textOriginal, '') AS body,
    coalesce(snippet.likeCount, 0) AS score, depth, parent_id, instant AS created_at
FROM both_levels JOIN valid_times ON text = snippet.publishedAt
WHERE comment_id IS NOT NULL
