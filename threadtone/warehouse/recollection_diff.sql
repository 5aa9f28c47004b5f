-- Each collection of a post matched, comment by comment, with the one before.
-- uses: run_sightings
WITH successions AS (
    SELECT *, lag(run_at) OVER (PARTITION BY platform_id, post_id ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT platform_id, post_id, run_at FROM run_sightings)
    QUALIFY previous_run_at IS NOT NULL
), later AS (
    SELECT s.*, comment_id, seq, body FROM successions s JOIN run_sightings USING (platform_id, post_id, run_at)
), earlier AS (
    SELECT s.*, comment_id, seq, body
    FROM successions s JOIN run_sightings r USING (platform_id, post_id)
    WHERE r.run_at = s.previous_run_at
)
SELECT platform_id, post_id, run_at, previous_run_at,
    count(*) FILTER (e.seq IS NULL) AS added, count(*) FILTER (l.seq IS NULL) AS gone,
    count(e.seq + l.seq) FILTER (e.body IS DISTINCT FROM l.body) AS edited,
    count(e.seq + l.seq) FILTER (e.body IS NOT DISTINCT FROM l.body) AS unchanged
FROM later l FULL JOIN earlier e USING (platform_id, post_id, run_at, previous_run_at, comment_id)
GROUP BY ALL
