-- The status of each landed line.
-- uses: landed_objects, valid_times
WITH checked AS (
    SELECT *, if(feed = 'reddit_trees', '$.comments', '$.items') AS payload,
        CASE WHEN json_type(document, '$.response_id') LIKE '%BIGINT'
            THEN TRY_CAST(document ->> '$.response_id' AS BIGINT) END AS id,
        CASE
            WHEN document IS NULL THEN 'corrupt'
            WHEN id IS NULL OR instant IS NULL OR json_type(document, payload) NOT IN ('NULL', 'ARRAY') THEN 'invalid'
            WHEN json_type(document, '$.error_reason') <> 'NULL' THEN 'failed'
            ELSE 'ok'
        END AS status
    FROM landed_objects LEFT JOIN valid_times ON text = (document ->> '$.run_at')
)
SELECT line_id, feed, status, CASE WHEN status IN ('ok', 'failed') THEN id END AS response_id,
    CASE WHEN status IN ('ok', 'failed') THEN instant END AS run_at,
    CASE WHEN status = 'ok' THEN CAST(coalesce(json_array_length(document, payload), 0) AS INTEGER) END AS item_count
FROM checked
