-- Daily mean polarity over comments, and over the means of the accounts.
-- uses: labelled_comments
WITH voices AS (
    SELECT platform_id, day, author, count(*) AS said, avg(polarity) AS tone
    FROM labelled_comments
    WHERE polarity IS NOT NULL AND author IS NOT NULL
    GROUP BY ALL
)
SELECT platform_id, day, CAST(sum(said) AS BIGINT) AS comments, count(*) AS accounts,
    max(said) / sum(said) AS loudest_share, weighted_avg(tone, said) AS net_sentiment,
    avg(tone) AS account_net_sentiment
FROM voices
GROUP BY ALL
