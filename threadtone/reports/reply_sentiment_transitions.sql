-- Replies by their own and their parent's sentiment.
-- uses: reply_pairs
SELECT platform_id, parent_sentiment, sentiment_label AS reply_sentiment, count(*) AS replies,
    count(*) / sum(count(*)) OVER (PARTITION BY platform_id, parent_sentiment) AS share
FROM reply_pairs
WHERE 'unknown' NOT IN (parent_sentiment, sentiment_label)
GROUP BY platform_id, parent_sentiment, sentiment_label
