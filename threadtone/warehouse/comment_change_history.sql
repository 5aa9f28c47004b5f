-- Each state of a comment's text and score, with the runs between which it held.
-- uses: run_sightings
WITH compared AS (
    SELECT *,
        CASE
            WHEN row_number() OVER runs = 1 THEN 'new'
            WHEN body IS DISTINCT FROM lag(body) OVER runs THEN 'text'
            WHEN score IS DISTINCT FROM lag(score) OVER runs THEN 'score'
        END AS change
    FROM run_sightings
    WINDOW runs AS (PARTITION BY platform_id, comment_id ORDER BY run_at)
)
SELECT platform_id, comment_id, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY platform_id, comment_id ORDER BY run_at) AS valid_to, change, body, score
FROM compared
WHERE change IS NOT NULL
