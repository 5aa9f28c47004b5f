-- Each record's lexicon sentiment, with its parent as context.
-- uses: model_inputs, clean_comments
WITH sums AS (
    SELECT seq, sum(polarity) AS total
    FROM (SELECT seq, unnest(regexp_extract_all(lower(model_input), '[\pL\pN_]+')) AS word FROM model_inputs)
    JOIN sentiment_lexicon USING (word)
    GROUP BY seq
)
SELECT seq, platform_id, comment_id, CAST(coalesce(total, 0) AS BIGINT) AS net,
    ['negative', 'neutral', 'positive'][sign(net) + 2] AS sentiment_label,
    if(net = 0, 0.5, (1 + 2 * abs(net)) / (4 + 2 * abs(net))) AS sentiment_score
FROM clean_comments LEFT JOIN sums USING (seq)
