-- How often each two-word phrase occurs on each platform.
-- uses: current_comments, record_words
SELECT platform_id, a.word || ' ' || b.word AS phrase, count(*) AS occurrences,
    CAST(sum(count(*)) OVER (PARTITION BY platform_id) AS BIGINT) AS total_phrases
FROM current_comments c
JOIN record_words a ON a.seq = c.seq
JOIN record_words b ON b.seq = c.seq AND b.word_no = a.word_no + 1
GROUP BY platform_id, phrase
