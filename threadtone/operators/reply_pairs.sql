-- Current comments that answer one higher up in the thread, with that parent.
-- uses: labelled_comments
SELECT r.*, p.author AS parent_author, p.sentiment_label AS parent_sentiment, p.created_at AS parent_created_at
FROM labelled_comments r
JOIN labelled_comments p ON p.platform_id = r.platform_id AND p.comment_id = r.parent_id AND p.depth < r.depth
