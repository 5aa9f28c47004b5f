-- The videos among the first 50 results of each successful response that were published on the day of its run or later.
-- uses: valid_times
SELECT l.* EXCLUDE (items, item), item.id.videoId AS post_id, item.snippet.title AS title,
    item.snippet.description AS body, instant AS created_at
FROM (
    SELECT *, unnest(items) AS item, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
    FROM (SELECT DISTINCT ON (response_id) * FROM youtube_search WHERE error_reason IS NULL)
) l
JOIN valid_times ON text = item.snippet.publishedAt
WHERE item_pos < 50 AND item.id.videoId IS NOT NULL
    AND instant AT TIME ZONE 'UTC' >= date_trunc('day', run_at AT TIME ZONE 'UTC')
