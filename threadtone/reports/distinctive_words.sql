-- The 25 words per language and sentiment with the highest ratio to the other sentiments.
-- uses: labelled_comments, record_words
WITH counts AS (
    SELECT language, sentiment_label, word, count(DISTINCT seq) AS with_label
    FROM labelled_comments JOIN record_words USING (seq)
    WHERE polarity IS NOT NULL
    GROUP BY ALL
), ratios AS (
    SELECT *, CAST(sum(with_label) OVER (PARTITION BY language, word) - with_label AS BIGINT) AS with_other,
        (with_label + 1) / (with_other + 1) AS ratio
    FROM counts
)
SELECT language, sentiment_label,
    CAST(row_number() OVER (
        PARTITION BY language, sentiment_label ORDER BY ratio DESC, with_label DESC, word
    ) AS INTEGER) AS word_rank,
    word, with_label, with_other, ratio
FROM ratios
WHERE with_label >= 5
QUALIFY word_rank <= 25
