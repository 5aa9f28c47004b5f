-- Each day's negative comments against the share of the 14 days before.
-- uses: labelled_comments
WITH days AS (
    SELECT platform_id, day, count(*) AS comments, count(*) FILTER (polarity = -1) AS negative
    FROM labelled_comments
    WHERE polarity IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.negative) / sum(b.comments) AS baseline_share
    FROM days d LEFT JOIN days b ON b.platform_id = d.platform_id AND b.day BETWEEN d.day - 14 AND d.day - 1
    GROUP BY ALL
)
SELECT *,
    (negative - comments * baseline_share) / nullif(sqrt(comments * baseline_share * (1 - baseline_share)), 0)
        AS z_score,
    coalesce(z_score >= 3, false) AS is_spike
FROM compared
