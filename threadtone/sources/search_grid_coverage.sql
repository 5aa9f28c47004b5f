-- Every search of each run's grid of subreddits and keywords, and what became of it.
WITH entries AS (
    SELECT plan_id, kind, term, min(list_pos) AS list_pos FROM search_terms GROUP BY ALL
), grid AS (
    SELECT run_at, r.plan_id, s.term AS subreddit, k.term AS keyword,
        row_number() OVER (PARTITION BY run_at, r.plan_id ORDER BY s.list_pos, s.term, k.list_pos, k.term) AS place
    FROM (SELECT DISTINCT run_at, plan_id FROM reddit_search) r
    JOIN entries s ON s.plan_id = r.plan_id AND s.kind = 'subreddit'
    JOIN entries k ON k.plan_id = r.plan_id AND k.kind = 'keyword'
)
SELECT run_at, plan_id, subreddit, keyword, CAST(place - 1 AS INTEGER) AS grid_pos,
    count(DISTINCT response_id) AS responses,
    CASE WHEN count(response_id) = 0 THEN 'missing' WHEN bool_or(error_reason IS NULL) THEN 'ok' ELSE 'failed' END
        AS status
FROM grid LEFT JOIN reddit_search USING (run_at, plan_id, subreddit, keyword)
GROUP BY run_at, plan_id, subreddit, keyword, place
