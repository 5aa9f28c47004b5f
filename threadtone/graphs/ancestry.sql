-- Every current comment with each of its ancestors and the links between them, itself included at 0.
-- uses: current_comments, reply_pairs
WITH RECURSIVE climb AS (
    SELECT platform_id, comment_id, comment_id AS ancestor_id, 0 AS hops FROM current_comments
    UNION ALL
    SELECT c.platform_id, c.comment_id, r.parent_id, hops + 1
    FROM climb c JOIN reply_pairs r ON r.platform_id = c.platform_id AND r.comment_id = c.ancestor_id
)
SELECT * FROM climb
