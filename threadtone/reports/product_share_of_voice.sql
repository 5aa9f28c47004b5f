-- Each product's weekly mentions, share and net sentiment per platform.
-- uses: labelled_comments, record_subjects
SELECT platform_id, week_start, subject AS product, count(*) AS comments,
    count(*) / sum(count(*)) OVER (PARTITION BY platform_id, week_start) AS share, avg(polarity) AS net_sentiment
FROM labelled_comments JOIN record_subjects USING (seq)
WHERE kind = 'product'
GROUP BY platform_id, week_start, subject
