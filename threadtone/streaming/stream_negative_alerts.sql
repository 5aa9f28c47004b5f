-- The six-hour windows in which more than half of at least ten comments on a product are negative.
-- uses: first_sightings, record_polarities, record_subjects
SELECT subject AS product, to_timestamp(first_hour * 3600) AS window_start,
    to_timestamp((first_hour + 6) * 3600) AS window_end, count(*) AS comments,
    count(*) FILTER (polarity = -1) AS negative
FROM (SELECT seq, unnest(generate_series(hour_no - 5, hour_no)) AS first_hour FROM first_sightings)
JOIN record_polarities USING (seq)
JOIN record_subjects USING (seq)
WHERE kind = 'product'
GROUP BY subject, first_hour
HAVING comments >= 10 AND negative > comments / 2
