-- Each comment's farthest ancestor.
-- uses: ancestry
WITH tops AS (
    SELECT platform_id, comment_id, arg_max(ancestor_id, hops) AS root_id, max(hops) AS hops FROM ancestry GROUP BY ALL
)
SELECT t.*, depth = 0 AS is_complete, count(*) OVER (PARTITION BY t.platform_id, root_id) AS thread_size
FROM tops t JOIN current_comments r ON r.platform_id = t.platform_id AND r.comment_id = root_id
