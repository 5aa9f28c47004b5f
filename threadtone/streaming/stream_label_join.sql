-- Each distinct record with its label, if that came within six hours of its run.
-- uses: named_labels
SELECT DISTINCT c.seq, platform_id, comment_id, l.seq IS NOT NULL AS on_time, labelled_at, sentiment_label
FROM comment_records c
LEFT JOIN named_labels l ON l.seq = c.seq AND abs(epoch_us(labelled_at) - epoch_us(run_at)) <= 21600000000
