-- Each account's first largest ten-minute window, if it holds five comments or more.
-- uses: current_comments
WITH windows AS (
    SELECT platform_id, author, count(*) OVER recent AS peak_comments, created_at AS peak_end,
        count(DISTINCT post_id) OVER recent AS peak_posts, count(*) OVER (PARTITION BY platform_id, author) AS comments
    FROM current_comments
    WHERE author IS NOT NULL
    WINDOW recent AS (
        PARTITION BY platform_id, author ORDER BY epoch_us(created_at) RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW
    )
)
SELECT *
FROM windows
WHERE peak_comments >= 5
QUALIFY row_number() OVER (PARTITION BY platform_id, author ORDER BY peak_comments DESC, peak_end) = 1
