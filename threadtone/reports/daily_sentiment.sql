-- Current comments per platform, day and lexicon sentiment.
-- uses: current_comments, label_sentiment
SELECT platform_id, day, sentiment_label,
    CASE platform_id WHEN 1 THEN 'Reddit' WHEN 2 THEN 'YouTube' END AS platform_name, dayname(day) AS day_of_week,
    count(*) AS comments, count(*) / sum(count(*)) OVER (PARTITION BY platform_id, day) AS share,
    avg(sentiment_score) AS mean_confidence
FROM current_comments JOIN label_sentiment USING (seq, platform_id)
GROUP BY platform_id, day, sentiment_label
