-- The lexicon's label of a reply alone against its label with context.
-- uses: label_sentiment
WITH own_words AS (
    SELECT seq,
        unnest(regexp_extract_all(lower(array_to_string(string_split(clean_body, ' ')[1:512], ' ')), '[\pL\pN_]+'))
            AS word
    FROM clean_comments
), own AS (
    SELECT seq, sum(polarity) AS total FROM own_words JOIN sentiment_lexicon USING (word) GROUP BY seq
), counts AS (
    SELECT platform_id, ['negative', 'neutral', 'positive'][sign(coalesce(total, 0)) + 2] AS own_label,
        sentiment_label AS context_label, count(*) AS records
    FROM label_sentiment JOIN model_inputs USING (seq) LEFT JOIN own USING (seq)
    WHERE has_context
    GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY platform_id, own_label) AS share FROM counts
