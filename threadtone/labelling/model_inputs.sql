-- Each record's cleaned text with its parent's from the same run, cut after 512 tokens.
-- uses: cleaning_stages
WITH parents AS (
    SELECT run_at, platform_id, comment_id, arg_max(clean_body, seq) AS text FROM cleaning_stages GROUP BY ALL
), joined AS (
    SELECT seq, p.text IS NOT NULL AS has_context,
        coalesce(clean_body || ' [CONTEXT: ' || p.text || ']', clean_body) AS whole,
        regexp_extract_all(whole, ' *[^ ]+') AS tokens
    FROM cleaning_stages c
    LEFT JOIN parents p
        ON p.run_at = c.run_at AND p.platform_id = c.platform_id AND p.comment_id = if(depth >= 1, parent_id, NULL)
)
SELECT seq, has_context, if(len(tokens) > 512, array_to_string(tokens[1:512], ''), whole) AS model_input,
    len(tokens) > 512 AS truncated
FROM joined
