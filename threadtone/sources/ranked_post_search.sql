-- Every hit of every term scored by BM25, without an index, and the best of each term.
-- uses: current_posts
WITH texts AS (
    SELECT platform_id, post_id, title, regexp_extract_all(lower(concat(title, ' ', body)), '[\pL\pN_]+') AS words,
        count(*) OVER platform AS posts, avg(len(words)) OVER platform AS mean_length
    FROM current_posts
    WINDOW platform AS (PARTITION BY platform_id)
), held AS (
    SELECT *, count(*) AS times
    FROM (SELECT * EXCLUDE (words), len(words) AS length, unnest(words) AS word FROM texts)
    GROUP BY ALL
), rated AS (
    SELECT *, count(*) OVER (PARTITION BY platform_id, word) AS holders FROM held
), sought AS (
    SELECT DISTINCT if(kind = 'keyword', 1, 2) AS platform_id, term,
        unnest(regexp_extract_all(lower(term), '[\pL\pN_]+')) AS word
    FROM search_terms
    WHERE kind IN ('keyword', 'query')
), hits AS (
    SELECT platform_id, term, post_id, title,
        sum(ln(1 + (posts - holders + 0.5) / (holders + 0.5)) * 2.2 * times
            / (times + 1.2 * (0.25 + 0.75 * length / mean_length))) AS relevance
    FROM sought JOIN rated USING (platform_id, word)
    GROUP BY ALL
)
SELECT platform_id, term,
    CAST(row_number() OVER (PARTITION BY platform_id, term ORDER BY round(relevance, 9) DESC, post_id) AS INTEGER)
        AS result_rank,
    post_id, title, relevance
FROM hits
QUALIFY result_rank <= if(platform_id = 1, 30, 50)
