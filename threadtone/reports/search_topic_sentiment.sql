-- Sentiment under the posts that match each topic's terms.
-- uses: keyword_search, labelled_comments
WITH members AS (
    SELECT DISTINCT platform_id, topic, post_id
    FROM keyword_search JOIN search_terms USING (term)
    WHERE topic IS NOT NULL AND kind = if(platform_id = 1, 'keyword', 'query')
)
SELECT platform_id, topic, count(DISTINCT post_id) AS posts, count(comment_id) AS comments,
    count(*) FILTER (polarity = -1) AS negative, count(*) FILTER (polarity = 0) AS neutral,
    count(*) FILTER (polarity = 1) AS positive, avg(polarity) AS net_sentiment
FROM members LEFT JOIN labelled_comments USING (platform_id, post_id)
GROUP BY ALL
