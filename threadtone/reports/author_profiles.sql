-- Activity and tone per account.
-- uses: labelled_comments
SELECT platform_id, author, count(*) AS comments, count(*) FILTER (polarity = -1) AS negative,
    count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity = 1) AS positive,
    avg(polarity) AS net_sentiment, count(DISTINCT post_id) AS posts, count(*) FILTER (depth >= 1) AS replies,
    count(DISTINCT day) AS active_days, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM labelled_comments
WHERE author IS NOT NULL
GROUP BY ALL
