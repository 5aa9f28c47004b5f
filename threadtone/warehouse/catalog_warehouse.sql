-- Each comment's latest labelled record with its post's title, first among the earlier runs and then among all.
-- uses: stored_sightings, named_labels
WITH steps (after_load, until) AS (
    VALUES (1, TIMESTAMPTZ '2024-12-16 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')
), comments AS (
    SELECT *
    FROM stored_sightings JOIN named_labels USING (seq) JOIN steps ON version < until
    QUALIFY row_number() OVER (PARTITION BY after_load, platform_id, comment_id ORDER BY version DESC, seq DESC) = 1
), posts AS (
    SELECT after_load, platform_id, post_id, title AS post_title
    FROM post_records JOIN steps ON run_at < until
    QUALIFY row_number() OVER (PARTITION BY after_load, platform_id, post_id ORDER BY run_at DESC, seq) = 1
)
SELECT after_load, platform_id, comment_id, version,
    CASE platform_id WHEN 1 THEN 'Reddit' WHEN 2 THEN 'YouTube' END AS platform_name, post_title, username,
    comment_text, language, dayname(to_timestamp(time_id) AT TIME ZONE 'UTC') AS day_of_week, sentiment_label
FROM comments LEFT JOIN posts USING (after_load, platform_id, post_id)
