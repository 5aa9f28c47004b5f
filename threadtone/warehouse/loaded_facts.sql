-- The sentiment_fact rows of all labelled records, without their ids.
-- uses: stored_sightings, named_labels
SELECT comment_id, platform_id, time_id, CAST(model_score AS FLOAT) AS sentiment_score, sentiment_label, version
FROM stored_sightings JOIN named_labels USING (seq)
