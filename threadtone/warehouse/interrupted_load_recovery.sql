-- What each run has in each table after a load that never stopped.
-- uses: loaded_comments
SELECT version, platform_id, count(*) AS comment_rows, count(*) AS fact_rows, count(DISTINCT username) AS users,
    count(DISTINCT time_id) AS seconds
FROM loaded_comments
GROUP BY ALL
