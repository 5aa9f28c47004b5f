-- Lexicon sentiments and scores of the current comments per post.
-- uses: current_comments, record_polarities
SELECT platform_id, post_id, count(*) AS comments, count(*) FILTER (polarity = -1) AS negative,
    count(*) FILTER (polarity = 0) AS neutral, count(*) FILTER (polarity = 1) AS positive,
    CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score, max(run_at) AS last_run_at
FROM current_comments JOIN record_polarities USING (seq)
GROUP BY ALL
