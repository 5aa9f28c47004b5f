-- Comment records from Reddit reply trees, numbered in pre-order before unusable ones are dropped.
-- uses: tree_objects
WITH numbered AS (
    SELECT run_at, post_id, CAST(len(path) - 1 AS INTEGER) AS depth,
        CAST(row_number() OVER (PARTITION BY run_at, post_id ORDER BY path) - 1 AS INTEGER) AS node_no,
        CASE json_type(node, '$.id') WHEN 'VARCHAR' THEN node ->> '$.id' END AS comment_id,
        CASE json_type(node, '$.author.name') WHEN 'VARCHAR' THEN node ->> '$.author.name' END AS author,
        CASE json_type(node, '$.body') WHEN 'VARCHAR' THEN node ->> '$.body' ELSE '' END AS body,
        CASE json_type(node, '$.parent_id') WHEN 'VARCHAR' THEN node ->> '$.parent_id' END AS parent_name,
        CASE WHEN json_type(node, '$.score') LIKE '%BIGINT' THEN TRY_CAST(node ->> '$.score' AS BIGINT) END AS score,
        CASE WHEN json_type(node, '$.created_utc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(node ->> '$.created_utc' AS DOUBLE) END AS created_utc
    FROM tree_objects
    WHERE NOT is_stub
)
SELECT run_at, post_id, node_no, comment_id, author, body, coalesce(score, 0) AS score, depth,
    CASE WHEN depth > 0 THEN string_split(parent_name, '_')[2] END AS parent_id,
    to_timestamp(floor(created_utc)) AS created_at
FROM numbered
WHERE author <> '[deleted]' AND comment_id IS NOT NULL AND created_utc >= 0 AND created_utc < 253402300800
