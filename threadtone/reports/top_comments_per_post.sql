-- The three highest-scored comments per post and sentiment.
-- uses: labelled_comments
SELECT platform_id, post_id, sentiment_label,
    CAST(row_number() OVER (
        PARTITION BY platform_id, post_id, sentiment_label ORDER BY score DESC NULLS LAST, created_at, comment_id
    ) AS INTEGER) AS comment_rank,
    comment_id, author, score, body
FROM labelled_comments
WHERE polarity IS NOT NULL
QUALIFY comment_rank <= 3
