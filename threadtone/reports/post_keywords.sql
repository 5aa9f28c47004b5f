-- The five words of the highest TF-IDF weight in each discussion.
-- uses: current_comments, record_words
WITH counts AS (
    SELECT platform_id, post_id, word, count(*) AS occurrences
    FROM current_comments JOIN record_words USING (seq)
    GROUP BY ALL
), weighted AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS discussions,
        occurrences * ln((SELECT count(DISTINCT (platform_id, post_id)) FROM counts) / discussions) AS weight
    FROM counts
)
SELECT platform_id, post_id,
    CAST(row_number() OVER (PARTITION BY platform_id, post_id ORDER BY round(weight, 9) DESC, word) AS INTEGER)
        AS word_rank,
    word, occurrences, discussions, weight
FROM weighted
QUALIFY word_rank <= 5
