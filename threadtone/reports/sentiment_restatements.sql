-- Each day's comments and mean polarity in the first run that covered it, and among current comments.
-- uses: run_sightings, named_labels, labelled_comments
WITH earliest AS (
    SELECT platform_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, run_at AS first_run_at,
        count(*) AS first_comments,
        avg(list_position(['negative', 'neutral', 'positive'], sentiment_label) - 2) AS first_net_sentiment
    FROM run_sightings LEFT JOIN named_labels USING (seq)
    GROUP BY platform_id, day, run_at
    QUALIFY row_number() OVER (PARTITION BY platform_id, day ORDER BY run_at) = 1
)
SELECT e.*, count(seq) AS comments, avg(polarity) AS net_sentiment, avg(polarity - first_net_sentiment) AS revision
FROM earliest e LEFT JOIN labelled_comments USING (platform_id, day)
GROUP BY ALL
