-- Lexicon sentiments of first sightings per platform and hour.
-- uses: first_sightings, record_polarities
SELECT platform_id, to_timestamp(hour_no * 3600) AS hour_start, count(*) AS comments,
    count(*) FILTER (polarity = -1) AS negative, count(*) FILTER (polarity = 0) AS neutral,
    count(*) FILTER (polarity = 1) AS positive
FROM first_sightings JOIN record_polarities USING (seq)
GROUP BY ALL
