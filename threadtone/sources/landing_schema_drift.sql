-- The top-level keys and JSON types of the landed lines.
-- uses: landed_objects
WITH usable AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_lines FROM landed_objects WHERE document IS NOT NULL
)
SELECT feed, field,
    CASE json_type(document, '$."' || field || '"')
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS line_count, count(*) / max(feed_lines) AS line_share,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM (SELECT *, unnest(json_keys(document)) AS field FROM usable)
GROUP BY ALL
