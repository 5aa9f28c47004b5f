-- Pairs of subjects that current comments name together, with their lift.
-- uses: current_comments, record_subjects
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY subject) AS comments
    FROM (SELECT DISTINCT seq, subject FROM record_subjects SEMI JOIN current_comments USING (seq))
)
SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS together, a.comments AS comments_a,
    b.comments AS comments_b, count(*) * (SELECT count(*) FROM current_comments) / (a.comments * b.comments) AS lift
FROM mentions a JOIN mentions b ON a.seq = b.seq AND a.subject < b.subject
GROUP BY a.subject, b.subject, a.comments, b.comments
