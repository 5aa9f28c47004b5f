-- Links, comments, authors and tone per platform and host.
-- uses: labelled_comments
WITH found AS (
    SELECT *, regexp_replace(rtrim(lower(written), '.'), '^www\.', '') AS host
    FROM (SELECT *, unnest(regexp_extract_all(body, 'https?://([A-Za-z0-9.-]+)', 1)) AS written FROM labelled_comments)
)
SELECT platform_id, host, count(*) AS links, count(DISTINCT seq) AS comments, count(DISTINCT author) AS authors,
    count(DISTINCT seq) FILTER (polarity = -1) AS negative, count(DISTINCT seq) FILTER (polarity = 1) AS positive
FROM found
WHERE host <> ''
GROUP BY ALL
