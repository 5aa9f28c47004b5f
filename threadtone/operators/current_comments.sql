-- Each comment's last sighting in its latest run, with the UTC day and week in which it was written.
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(date_trunc('week', day) AS DATE) AS week_start
FROM comment_records
QUALIFY row_number() OVER (PARTITION BY platform_id, comment_id ORDER BY run_at DESC, seq DESC) = 1
