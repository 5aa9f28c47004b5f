-- The sign of each distinct record's own words in the lexicon.
-- uses: clean_comments, record_words
SELECT seq, sign(coalesce(sum(polarity), 0)) AS polarity
FROM clean_comments LEFT JOIN record_words USING (seq) LEFT JOIN sentiment_lexicon USING (word)
GROUP BY seq
