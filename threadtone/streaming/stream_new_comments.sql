-- Each comment as it first arrived.
-- uses: first_sightings
SELECT platform_id, comment_id, seq, run_at, post_id, author, body, created_at FROM first_sightings
