-- Sentiment and mean score per platform and depth.
-- uses: labelled_comments
SELECT platform_id, depth, count(*) AS comments, count(*) FILTER (polarity = -1) AS negative,
    count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity = 1) AS positive,
    avg(polarity) AS net_sentiment, avg(score) AS mean_score
FROM labelled_comments
GROUP BY ALL
