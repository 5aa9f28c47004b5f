-- Accounts by their first and last sentiment about a product that they named more than once.
-- uses: labelled_comments, record_subjects
WITH courses AS (
    SELECT subject AS product, list(sentiment_label ORDER BY created_at, comment_id) AS course
    FROM labelled_comments JOIN record_subjects USING (seq)
    WHERE kind = 'product' AND polarity IS NOT NULL AND author IS NOT NULL
    GROUP BY platform_id, author, subject
)
SELECT product, course[1] AS first_sentiment, course[-1] AS last_sentiment, count(*) AS accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY product, first_sentiment) AS share
FROM courses
WHERE len(course) > 1
GROUP BY product, first_sentiment, last_sentiment
