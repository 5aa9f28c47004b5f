-- Sentiment counts for all eight groupings of platform, language and weekday.
-- uses: labelled_comments
WITH described AS (
    SELECT CASE platform_id WHEN 1 THEN 'Reddit' WHEN 2 THEN 'YouTube' ELSE 'other' END AS site, language AS tongue,
        dayname(day) AS weekday, polarity
    FROM labelled_comments
)
SELECT CAST(grouping(site, tongue, weekday) AS INTEGER) AS rolled_up, coalesce(site, 'all') AS platform,
    coalesce(tongue, 'all') AS language, coalesce(weekday, 'all') AS day_of_week, count(*) AS comments,
    count(*) FILTER (polarity = -1) AS negative, count(*) FILTER (polarity = 0) AS neutral,
    count(*) FILTER (polarity = 1) AS positive, avg(polarity) AS net_sentiment
FROM described
GROUP BY CUBE (site, tongue, weekday)
HAVING count(*) > 0
