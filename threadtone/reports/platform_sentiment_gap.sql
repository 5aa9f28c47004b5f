-- A two-proportion z-test per aspect between the platforms' negative shares.
-- uses: labelled_comments, record_subjects
WITH rates AS (
    SELECT subject AS aspect, count(*) FILTER (platform_id = 1) AS n1, count(*) FILTER (platform_id = 2) AS n2,
        avg(if(polarity = -1, 1, 0)) FILTER (platform_id = 1) AS p1,
        avg(if(polarity = -1, 1, 0)) FILTER (platform_id = 2) AS p2, avg(if(polarity = -1, 1, 0)) AS p
    FROM labelled_comments JOIN record_subjects USING (seq)
    WHERE kind = 'aspect' AND polarity IS NOT NULL AND platform_id IN (1, 2)
    GROUP BY subject
)
SELECT aspect, n1 AS reddit_comments, n2 AS youtube_comments, p1 AS reddit_negative_share, p2 AS youtube_negative_share,
    (p1 - p2) / nullif(sqrt(p * (1 - p) * (1 / n1 + 1 / n2)), 0) AS z_score
FROM rates
WHERE n1 > 0 AND n2 > 0
