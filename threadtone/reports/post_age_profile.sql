-- Comments by the age of their post in whole hours.
-- uses: current_posts, current_comments
WITH hours AS (
    SELECT platform_id, (epoch_us(c.created_at) - epoch_us(p.created_at)) // 3600000000 AS age_hours,
        count(*) AS comments, count(DISTINCT post_id) AS posts
    FROM current_comments c JOIN current_posts p USING (platform_id, post_id)
    WHERE c.created_at >= p.created_at
    GROUP BY ALL
)
SELECT *,
    sum(comments) OVER (PARTITION BY platform_id ORDER BY age_hours) / sum(comments) OVER (PARTITION BY platform_id)
        AS cumulative_share
FROM hours
