-- The descendants of each answered comment.
-- uses: ancestry, labelled_comments
SELECT platform_id, ancestor_id AS comment_id, count(*) FILTER (hops = 1) AS direct_replies, count(*) AS descendants,
    count(*) FILTER (polarity = -1) AS negative, count(*) FILTER (polarity = 1) AS positive, max(hops) AS height
FROM ancestry JOIN labelled_comments USING (platform_id, comment_id)
WHERE hops > 0
GROUP BY platform_id, ancestor_id
