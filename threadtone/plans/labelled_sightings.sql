-- Comment records as the end-to-end loads store them: cleaned, and with the lexicon's sentiment.
-- uses: stored_sightings, clean_comments, label_sentiment
SELECT version, s.comment_id, s.platform_id, post_id, username, parent_comment_id, clean_body AS comment_text,
    comment_depth, engagement_score, time_id, dayname(to_timestamp(time_id) AT TIME ZONE 'UTC') AS day_of_week,
    sentiment_label, CAST(sentiment_score AS FLOAT) AS sentiment_score
FROM stored_sightings s JOIN clean_comments USING (seq) JOIN label_sentiment USING (seq)
