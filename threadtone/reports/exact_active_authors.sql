-- The distinct authors of each active day and of the 7 and 28 days that end with it.
WITH activity AS (
    SELECT DISTINCT platform_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, author
    FROM comment_records
    WHERE author IS NOT NULL
)
SELECT d.platform_id, d.day, count(DISTINCT author) FILTER (a.day = d.day) AS authors_1d,
    count(DISTINCT author) FILTER (a.day > d.day - 7) AS authors_7d, count(DISTINCT author) AS authors_28d
FROM (SELECT DISTINCT platform_id, day FROM activity) d
JOIN activity a ON a.platform_id = d.platform_id AND a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.platform_id, d.day
