-- The comments that each kind of run loads, once per run and id, in the shape of comment records.
-- uses: comments_of_found_posts
SELECT row_number() OVER () AS seq, * EXCLUDE (place)
FROM comments_of_found_posts
QUALIFY row_number() OVER (PARTITION BY platform_id, run_kind, run_at, comment_id ORDER BY post_id DESC, place DESC) = 1
