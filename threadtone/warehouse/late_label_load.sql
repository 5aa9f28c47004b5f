-- The records of each run by whether their label existed at the last run, came after it, or is missing.
-- uses: named_labels
SELECT run_at, platform_id, count(*) FILTER (labelled_at <= last_run) AS loaded_at_once,
    count(*) FILTER (labelled_at > last_run) AS loaded_late, count(*) FILTER (labelled_at IS NULL) AS still_waiting
FROM (SELECT DISTINCT seq, run_at, platform_id, max(run_at) OVER () AS last_run FROM comment_records)
LEFT JOIN named_labels USING (seq)
GROUP BY ALL
