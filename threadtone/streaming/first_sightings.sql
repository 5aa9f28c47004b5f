-- The record with which each comment first arrived.
SELECT *, CAST(floor(epoch(created_at) / 3600) AS BIGINT) AS hour_no
FROM comment_records
QUALIFY row_number() OVER (PARTITION BY platform_id, comment_id ORDER BY seq) = 1
