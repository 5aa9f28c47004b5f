-- Weekly mean polarity, plain and weighted by score.
-- uses: labelled_comments
SELECT platform_id, week_start, count(*) AS comments, avg(polarity) AS net_sentiment,
    CAST(sum(weight) AS BIGINT) AS total_weight,
    sum(weight * polarity) / nullif(sum(weight), 0) AS weighted_net_sentiment
FROM (SELECT *, if(score > 0, score, 0) AS weight FROM labelled_comments WHERE polarity IS NOT NULL)
GROUP BY ALL
