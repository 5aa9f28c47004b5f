-- Each comment's last record in every run.
SELECT *
FROM comment_records
QUALIFY row_number() OVER (PARTITION BY platform_id, comment_id, run_at ORDER BY seq DESC) = 1
