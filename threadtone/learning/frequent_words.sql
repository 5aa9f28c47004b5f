-- The words of at least 20 current comments of known sentiment, with their polarity in the lexicon.
-- uses: labelled_comments, record_words
SELECT word, count(DISTINCT seq) AS comments, x.polarity AS listed_polarity
FROM labelled_comments c JOIN record_words USING (seq) LEFT JOIN sentiment_lexicon x USING (word)
WHERE c.polarity IS NOT NULL
GROUP BY ALL
HAVING comments >= 20
