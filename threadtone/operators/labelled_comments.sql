-- Current comments with the outside models' labels. The polarity is null for an unknown sentiment.
-- uses: current_comments, named_labels
SELECT c.*, coalesce(l.language, 'unknown') AS language, coalesce(l.sentiment_label, 'unknown') AS sentiment_label,
    CASE l.sentiment_label WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 WHEN 'positive' THEN 1 END AS polarity
FROM current_comments c LEFT JOIN named_labels l USING (seq)
