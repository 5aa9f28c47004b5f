-- Every extracted comment whose post a search of its run found, with the kind of that search and its place.
-- uses: reddit_posts_extract, reddit_comments_extract, youtube_videos_extract, youtube_comments_extract
SELECT 1 AS platform_id, run_kind, [node_no] AS place, c.* EXCLUDE (node_no)
FROM reddit_comments_extract c JOIN reddit_posts_extract USING (run_at, post_id)
UNION ALL
SELECT 2, run_kind, [thread_pos, reply_pos], c.* EXCLUDE (thread_pos, reply_pos)
FROM youtube_comments_extract c JOIN youtube_videos_extract USING (run_at, post_id)
