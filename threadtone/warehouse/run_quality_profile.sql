-- Volume, repeats, gaps and lateness per run and platform.
WITH placed AS (
    SELECT *, min(run_at) OVER (PARTITION BY platform_id, comment_id) AS first_run,
        max(run_at) OVER (ORDER BY seq) AS newest_run_so_far, seq IN (SELECT seq FROM comment_labels) AS is_labelled
    FROM comment_records
)
SELECT run_at, platform_id, count(*) AS delivered_rows, count(DISTINCT seq) AS records,
    count(DISTINCT comment_id) AS comments, count(DISTINCT comment_id) FILTER (run_at = first_run) AS new_comments,
    count(DISTINCT seq) FILTER (author IS NULL) AS null_authors,
    count(DISTINCT seq) FILTER (body IS NULL OR body = '') AS empty_bodies,
    count(DISTINCT seq) FILTER (is_labelled) AS labelled_records,
    count(DISTINCT seq) FILTER (newest_run_so_far > run_at) AS late_records
FROM placed
GROUP BY ALL
