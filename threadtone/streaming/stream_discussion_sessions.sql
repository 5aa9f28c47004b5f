-- The bursts of each post's first sightings that more than 30 minutes of silence separate.
-- uses: first_sightings
WITH marked AS (
    SELECT *, if(epoch_us(created_at) - epoch_us(lag(created_at) OVER post) > 1800000000, 1, 0) AS opens
    FROM first_sightings
    WINDOW post AS (PARTITION BY platform_id, post_id ORDER BY created_at)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY platform_id, post_id ORDER BY created_at) AS session_no FROM marked
)
SELECT platform_id, post_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS comments,
    count(*) FILTER (depth >= 1) AS replies
FROM numbered
GROUP BY platform_id, post_id, session_no
