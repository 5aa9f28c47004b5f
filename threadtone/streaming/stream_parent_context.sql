-- Each distinct reply record with the last record of its parent that arrived before it.
-- uses: cleaning_stages
SELECT r.seq, r.platform_id, r.comment_id, p.seq AS parent_seq, p.clean_body AS parent_text,
    p.run_at <> r.run_at AS other_run
FROM cleaning_stages r
ASOF LEFT JOIN cleaning_stages p ON p.platform_id = r.platform_id AND p.comment_id = r.parent_id AND r.seq > p.seq
WHERE r.depth >= 1
