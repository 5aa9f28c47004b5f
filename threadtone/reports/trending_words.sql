-- The 20 words per week that grew most since the week before.
-- uses: current_comments, record_words
WITH counts AS (
    SELECT week_start, word, count(DISTINCT seq) AS comments
    FROM current_comments JOIN record_words USING (seq)
    GROUP BY ALL
), compared AS (
    SELECT c.*, coalesce(p.comments, 0) AS previous_comments, (c.comments + 1) / (previous_comments + 1) AS growth
    FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.week_start = c.week_start - 7
)
SELECT week_start,
    CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, comments DESC, word) AS INTEGER) AS word_rank,
    word, comments, previous_comments, growth
FROM compared
WHERE comments >= 5 AND growth > 1
QUALIFY word_rank <= 20
