-- The comments that a load of the runs of every kind stores, once per run and id, in the shape of comment records.
-- uses: comments_of_found_posts
SELECT row_number() OVER () AS seq, * EXCLUDE (place, run_kind)
FROM comments_of_found_posts
QUALIFY row_number() OVER (PARTITION BY platform_id, run_at, comment_id ORDER BY post_id DESC, place DESC) = 1
