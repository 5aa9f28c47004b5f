-- Every term compared with every current post of its platform.
-- uses: current_posts
WITH terms AS (
    SELECT DISTINCT if(kind = 'keyword', 1, 2) AS platform_id, term,
        regexp_extract_all(lower(term), '[\pL\pN_]+') AS wanted
    FROM search_terms
    WHERE kind IN ('keyword', 'query')
), texts AS (
    SELECT platform_id, post_id, regexp_extract_all(lower(coalesce(title, '')), '[\pL\pN_]+') AS title_words,
        regexp_extract_all(lower(concat(title, ' ', body)), '[\pL\pN_]+') AS all_words
    FROM current_posts
)
SELECT platform_id, term, post_id, list_has_all(title_words, wanted) AS in_title
FROM terms JOIN texts USING (platform_id)
WHERE len(wanted) > 0 AND list_has_all(all_words, wanted)
