-- Agreement and Cohen's kappa between the lexicon and the outside model, per language.
-- uses: label_sentiment, named_labels
WITH pairs AS (
    SELECT language, m.sentiment_label AS model, x.sentiment_label AS lexicon
    FROM label_sentiment x JOIN named_labels m USING (seq)
    WHERE m.sentiment_label <> 'unknown'
), rates AS (
    SELECT language, count(*) AS records, count(*) FILTER (model = lexicon) AS agreeing,
        count(*) FILTER (list_sort([model, lexicon]) = ['negative', 'positive']) AS opposite,
        avg(if(model = lexicon, 1, 0)) AS agreement,
        avg(if(model = 'negative', 1, 0)) * avg(if(lexicon = 'negative', 1, 0))
            + avg(if(model = 'neutral', 1, 0)) * avg(if(lexicon = 'neutral', 1, 0))
            + avg(if(model = 'positive', 1, 0)) * avg(if(lexicon = 'positive', 1, 0)) AS chance
    FROM pairs
    GROUP BY language
)
SELECT *, (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM rates
