-- Changes of label between successive labelled sightings of a comment with the same text.
-- uses: run_sightings, named_labels
WITH labelled AS (
    SELECT * FROM run_sightings JOIN named_labels USING (seq) WHERE sentiment_label <> 'unknown'
)
SELECT n.platform_id, count(*) AS relabelled, count(*) FILTER (n.language <> b.language) AS language_changes,
    count(*) FILTER (n.sentiment_label <> b.sentiment_label) AS sentiment_changes,
    avg(abs(n.model_score - b.model_score)) AS mean_confidence_change
FROM labelled n
ASOF JOIN labelled b ON b.platform_id = n.platform_id AND b.comment_id = n.comment_id AND n.run_at > b.run_at
WHERE n.body = b.body
GROUP BY n.platform_id
