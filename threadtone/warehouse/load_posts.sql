-- One post_dim row per distinct post record.
SELECT post_id, platform_id, title, body AS description, url, coalesce(score, 0) AS engagement_score,
    CAST(floor(epoch(created_at)) AS BIGINT) AS time_id, run_at AS version
FROM (SELECT DISTINCT * FROM post_records)
