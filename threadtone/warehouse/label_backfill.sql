-- Each current comment's usable model label, or else the lexicon's.
-- uses: current_comments, named_labels, label_sentiment
SELECT c.platform_id, c.comment_id, if(m.seq IS NULL, 'lexicon', 'model') AS label_source,
    coalesce(m.sentiment_label, x.sentiment_label) AS sentiment_label,
    if(m.seq IS NULL, x.sentiment_score, model_score) AS sentiment_score, run_at AS version
FROM current_comments c
JOIN label_sentiment x ON x.seq = c.seq
LEFT JOIN named_labels m ON m.seq = c.seq AND m.sentiment_label <> 'unknown'
