-- Every value of a record that is null or outside the range of its warehouse column.
WITH both_tables AS (
    SELECT 'post_dim' AS target_table, seq, score, created_at FROM post_records
    UNION SELECT 'comment_dim', seq, score, created_at FROM comment_records
)
SELECT target_table, seq, 'engagement_score' AS column_name, if(score IS NULL, 'null', 'out_of_range') AS violation,
    score AS bad_value
FROM both_tables
WHERE score IS NULL OR score NOT BETWEEN 0 AND 4294967295
UNION SELECT target_table, seq, 'time_id', 'out_of_range', CAST(floor(epoch(created_at)) AS BIGINT)
FROM both_tables
WHERE epoch(created_at) < 0
UNION SELECT 'post_dim', seq, 'title', 'null', NULL FROM post_records WHERE title IS NULL
UNION SELECT 'post_dim', seq, 'description', 'null', NULL FROM post_records WHERE body IS NULL
UNION SELECT 'post_dim', seq, 'url', 'null', NULL FROM post_records WHERE url IS NULL
UNION SELECT 'comment_dim', seq, 'user_id', 'null', NULL FROM comment_records WHERE author IS NULL
UNION SELECT 'comment_dim', seq, 'comment_text', 'null', NULL FROM comment_records WHERE body IS NULL
UNION SELECT 'comment_dim', seq, 'comment_depth', 'out_of_range', depth
FROM comment_records
WHERE depth NOT BETWEEN -32768 AND 32767
