-- The union and intersection of the audiences of every two products.
-- uses: current_comments, record_subjects
WITH audiences AS (
    SELECT subject, list(DISTINCT platform_id || ':' || author) AS accounts
    FROM current_comments JOIN record_subjects USING (seq)
    WHERE kind = 'product' AND author IS NOT NULL
    GROUP BY subject
)
SELECT a.subject AS product_a, b.subject AS product_b, len(list_distinct(a.accounts || b.accounts)) AS either_authors,
    len(a.accounts) + len(b.accounts) - either_authors AS both_authors
FROM audiences a JOIN audiences b ON a.subject < b.subject
