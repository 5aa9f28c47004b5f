-- One row per comment, from its latest sighting.
-- uses: stored_sightings
SELECT * EXCLUDE (seq), min(version) OVER (PARTITION BY platform_id, comment_id) AS first_version
FROM stored_sightings
QUALIFY row_number() OVER (PARTITION BY platform_id, comment_id ORDER BY version DESC, seq DESC) = 1
