-- Each label of the outside models once, with its language and sentiment by name.
SELECT DISTINCT seq, labelled_at, model_score, coalesce(lang, 'unknown') AS language,
    CASE model_label
        WHEN 'LABEL_0' THEN 'negative' WHEN 'LABEL_1' THEN 'neutral' WHEN 'LABEL_2' THEN 'positive' ELSE 'unknown'
    END AS sentiment_label
FROM comment_labels
