-- One row per current post, with the number of its other records.
-- uses: current_posts
SELECT platform_id, post_id, title, body AS description, url, coalesce(score, 0) AS engagement_score,
    CAST(floor(epoch(created_at)) AS BIGINT) AS time_id, run_at AS version, records - 1 AS superseded_rows
FROM current_posts
JOIN (SELECT platform_id, post_id, count(DISTINCT seq) AS records FROM post_records GROUP BY ALL)
    USING (platform_id, post_id)
