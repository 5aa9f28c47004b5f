-- The active accounts of each weekly cohort in each later week.
-- uses: current_comments
WITH cohorts AS (
    SELECT platform_id, author, min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY platform_id, min(week_start)) AS cohort_size
    FROM current_comments
    WHERE author IS NOT NULL
    GROUP BY platform_id, author
)
SELECT platform_id, cohort_week, CAST((week_start - cohort_week) // 7 AS INTEGER) AS weeks_later,
    count(DISTINCT author) AS active_authors, cohort_size, count(DISTINCT author) / cohort_size AS retention
FROM current_comments JOIN cohorts USING (platform_id, author)
GROUP BY platform_id, cohort_week, weeks_later, cohort_size
