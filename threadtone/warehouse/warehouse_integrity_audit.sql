-- The broken links of each current comment.
-- uses: current_comments
SELECT *
FROM (
    SELECT c.platform_id, c.comment_id,
        unnest([
            if(o.post_id IS NULL, 'missing_post', NULL),
            if(c.seq NOT IN (SELECT seq FROM comment_labels), 'missing_label', NULL),
            if(c.depth >= 1 AND p.seq IS NULL, 'missing_parent', NULL),
            if(c.depth >= 1 AND p.post_id <> c.post_id, 'other_post', NULL),
            if(c.depth >= 1 AND p.depth <> c.depth - 1, 'wrong_depth', NULL),
            if(c.depth >= 1 AND p.created_at > c.created_at, 'before_parent', NULL)
        ]) AS problem,
        c.post_id
    FROM current_comments c
    LEFT JOIN current_comments p ON p.platform_id = c.platform_id AND p.comment_id = c.parent_id
    LEFT JOIN (SELECT DISTINCT platform_id, post_id FROM post_records) o
        ON o.platform_id = c.platform_id AND o.post_id = c.post_id
)
WHERE problem IS NOT NULL
