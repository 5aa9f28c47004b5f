-- The results of Reddit searches that count: usable, recent enough, 30 per response.
WITH listed AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_pos
    FROM (SELECT DISTINCT ON (response_id) * FROM reddit_search WHERE error_reason IS NULL)
)
SELECT run_at, run_kind, item.id AS post_id, item.title AS title, item.selftext AS body, item.url AS url,
    to_timestamp(floor(item.created_utc)) AS created_at, coalesce(item.score, 0) AS score,
    fetched_at, response_id, item_pos
FROM listed
WHERE item.id IS NOT NULL AND item.created_utc >= 0 AND item.created_utc < 253402300800
    AND (run_kind <> 'daily' OR floor(item.created_utc) >= epoch(run_at) - 86400)
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY item_pos) <= 30
