-- The comment_dim rows of all labelled records, without their user ids.
-- uses: stored_sightings, named_labels
SELECT comment_id, post_id, username, platform_id, parent_comment_id, comment_text, language, engagement_score,
    comment_depth, time_id, version
FROM stored_sightings JOIN named_labels USING (seq)
