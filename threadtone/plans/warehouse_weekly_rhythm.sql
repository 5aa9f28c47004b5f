-- Each comment's latest labelled sighting, counted by the hour of the week in which it was written.
-- uses: named_labels
WITH latest AS (
    SELECT *, created_at AT TIME ZONE 'UTC' AS written,
        list_position(['negative', 'neutral', 'positive'], sentiment_label) - 2 AS polarity
    FROM comment_records JOIN named_labels USING (seq)
    QUALIFY row_number() OVER (PARTITION BY platform_id, comment_id ORDER BY run_at DESC, seq DESC) = 1
)
SELECT platform_id, dayname(written) AS day_of_week, CAST(hour(written) AS INTEGER) AS hour,
    count(DISTINCT author) AS authors, count(*) AS comments, count(*) FILTER (polarity = -1) AS negative,
    count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity = 1) AS positive,
    avg(polarity) AS net_sentiment
FROM latest
GROUP BY ALL
