-- Exact percentiles of the wait for a first reply, per platform and sentiment.
-- uses: labelled_comments, reply_pairs
WITH waits AS (
    SELECT platform_id, parent_id AS comment_id, min(epoch_us(created_at) - epoch_us(parent_created_at)) / 1e6 AS wait
    FROM reply_pairs
    WHERE created_at >= parent_created_at
    GROUP BY platform_id, parent_id
)
SELECT platform_id, sentiment_label, count(*) AS comments, count(wait) AS answered,
    quantile_cont(wait, 0.5) AS median_seconds, quantile_cont(wait, 0.9) AS p90_seconds
FROM labelled_comments LEFT JOIN waits USING (platform_id, comment_id)
GROUP BY ALL
