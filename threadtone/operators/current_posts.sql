-- Each post's first sighting in its latest run.
SELECT *
FROM post_records
QUALIFY row_number() OVER (PARTITION BY platform_id, post_id ORDER BY run_at DESC, seq) = 1
