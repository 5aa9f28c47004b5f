-- One row per account, without its id.
SELECT platform_id, author AS username, min(run_at) AS first_version, max(run_at) AS version
FROM comment_records
WHERE author IS NOT NULL
GROUP BY ALL
