-- Those posts together with the comment records, which stand for the comments of all runs, labelled by the lexicon.
-- uses: posts_of_all_runs, labelled_sightings
SELECT * FROM posts_of_all_runs
UNION ALL BY NAME
SELECT 'comment' AS item_kind, platform_id, version, comment_id AS item_id, post_id, comment_text AS content,
    engagement_score, time_id, day_of_week, username, sentiment_label, sentiment_score
FROM labelled_sightings
