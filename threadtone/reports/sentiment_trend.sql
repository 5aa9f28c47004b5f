-- Net sentiment of every calendar day and of the seven days that end with it.
-- uses: labelled_comments
WITH kept AS (
    SELECT platform_id, day, polarity FROM labelled_comments WHERE polarity IS NOT NULL
), calendar AS (
    SELECT platform_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM kept
    GROUP BY platform_id
)
SELECT c.platform_id, c.day, count(polarity) FILTER (k.day = c.day) AS comments,
    avg(polarity) FILTER (k.day = c.day) AS net_sentiment, count(polarity) AS comments_7d,
    avg(polarity) AS net_sentiment_7d
FROM calendar c LEFT JOIN kept k ON k.platform_id = c.platform_id AND k.day BETWEEN c.day - 6 AND c.day
GROUP BY c.platform_id, c.day
