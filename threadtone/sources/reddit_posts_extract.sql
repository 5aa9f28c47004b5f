-- Post records from Reddit searches: the first sighting per run.
-- uses: reddit_sightings
SELECT * EXCLUDE (fetched_at, response_id, item_pos)
FROM reddit_sightings
QUALIFY row_number() OVER (PARTITION BY run_at, run_kind, post_id ORDER BY fetched_at, response_id, item_pos) = 1
