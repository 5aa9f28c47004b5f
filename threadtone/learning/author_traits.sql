-- The shares of negative comments, positive comments and replies of each account with three or more of known sentiment.
-- uses: labelled_comments
SELECT platform_id, author, avg(if(polarity = -1, 1, 0)) AS negative_share,
    avg(if(polarity = 1, 1, 0)) AS positive_share, avg(if(depth >= 1, 1, 0)) AS reply_share
FROM labelled_comments
WHERE polarity IS NOT NULL AND author IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
