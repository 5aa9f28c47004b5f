-- Each distinct comment record in the warehouse's terms.
SELECT DISTINCT seq, platform_id, comment_id, post_id, author AS username, coalesce(parent_id, '') AS parent_comment_id,
    coalesce(body, '') AS comment_text, coalesce(score, 0) AS engagement_score, depth AS comment_depth,
    CAST(floor(epoch(created_at)) AS BIGINT) AS time_id, run_at AS version
FROM comment_records
