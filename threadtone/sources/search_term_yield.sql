-- Requests, hits, posts and exclusive posts per search term.
WITH responses AS (
    SELECT 1 AS platform_id, keyword AS term, response_id, error_reason, [i.id FOR i IN items] AS ids FROM reddit_search
    UNION SELECT 2, search_query, response_id, error_reason, [i.id.videoId FOR i IN items] FROM youtube_search
), found AS (
    SELECT *, count(DISTINCT term) OVER (PARTITION BY platform_id, post_id) AS finders
    FROM (SELECT platform_id, term, response_id, unnest(ids) AS post_id FROM responses WHERE error_reason IS NULL)
)
SELECT platform_id, term, count(DISTINCT response_id) AS requests,
    count(DISTINCT response_id) FILTER (error_reason IS NOT NULL) AS failed_requests, count(post_id) AS hits,
    count(DISTINCT post_id) AS posts, count(DISTINCT post_id) FILTER (finders = 1) AS exclusive_posts
FROM responses LEFT JOIN found USING (platform_id, term, response_id)
GROUP BY ALL
