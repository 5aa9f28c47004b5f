-- The videos on all pages that a walk from page 0 reaches, ranked per search.
-- uses: videos_of_the_day
WITH RECURSIVE landed AS (
    SELECT run_at, plan_id, search_query, page_no, response_id, next_page_token
    FROM youtube_search
    WHERE error_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_at, plan_id, search_query, page_no ORDER BY response_id DESC) = 1
), reached AS (
    SELECT * FROM landed WHERE page_no = 0
    UNION ALL
    SELECT l.*
    FROM reached r JOIN landed l USING (run_at, plan_id, search_query)
    WHERE l.page_no = r.page_no + 1 AND r.next_page_token IS NOT NULL
)
SELECT run_at, plan_id, search_query,
    CAST(row_number() OVER (PARTITION BY run_at, plan_id, search_query ORDER BY page_no, item_pos) AS INTEGER)
        AS result_rank,
    page_no, item_pos, post_id, title, created_at
FROM videos_of_the_day SEMI JOIN reached USING (response_id)
