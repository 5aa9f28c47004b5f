-- One row per second in which a post or comment record was written.
-- uses: load_posts, stored_sightings
SELECT time_id, dayname(to_timestamp(time_id) AT TIME ZONE 'UTC') AS day_of_week, to_timestamp(time_id) AS time,
    count(*) AS source_rows
FROM (SELECT time_id FROM load_posts UNION ALL SELECT time_id FROM stored_sightings)
GROUP BY time_id
