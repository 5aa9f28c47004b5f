-- Sentiment per product and aspect, taking the product from the post's title where a comment names none.
-- uses: current_posts, labelled_comments, record_subjects
WITH named AS (
    SELECT seq, subject AS product FROM record_subjects WHERE kind = 'product'
), in_titles AS (
    SELECT platform_id, post_id, subject AS product
    FROM (SELECT *, unnest(regexp_extract_all(lower(title), '[\pL\pN_]+')) AS word FROM current_posts)
    JOIN subject_words USING (word)
    WHERE kind = 'product'
), meant AS (
    SELECT * FROM named
    UNION SELECT seq, product
    FROM labelled_comments JOIN in_titles USING (platform_id, post_id) ANTI JOIN named USING (seq)
)
SELECT product, subject AS aspect, count(*) AS comments, count(*) FILTER (polarity = -1) AS negative,
    count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity = 1) AS positive,
    avg(polarity) AS net_sentiment
FROM labelled_comments JOIN meant USING (seq) JOIN record_subjects USING (seq)
WHERE kind = 'aspect' AND polarity IS NOT NULL
GROUP BY ALL
