-- Every object in the last readable reply tree of each run and post, with its path, but none beneath a stub.
WITH RECURSIVE used AS (
    SELECT *
    FROM reddit_trees
    WHERE error_reason IS NULL AND CASE WHEN json_valid(comments_json) THEN json_type(comments_json) END = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY run_at, post_id ORDER BY response_id DESC) = 1
), walk AS (
    SELECT run_at, post_id, [generate_subscripts(nodes, 1)] AS path, unnest(nodes) AS node
    FROM (SELECT run_at, post_id, json_extract(comments_json, '$[*]') AS nodes FROM used)
    UNION ALL
    SELECT run_at, post_id, list_append(path, generate_subscripts(nodes, 1)), unnest(nodes)
    FROM (
        SELECT run_at, post_id, path, json_extract(node, '$.replies[*]') AS nodes
        FROM walk
        WHERE (node ->> '$.kind') IS DISTINCT FROM 'more'
    )
)
SELECT *, (node ->> '$.kind') IS NOT DISTINCT FROM 'more' AS is_stub FROM walk WHERE json_type(node) = 'OBJECT'
