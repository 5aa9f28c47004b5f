-- Every time in the YouTube feeds and landed lines that is written exactly like 2024-11-20T12:34:56Z.
WITH written AS (
    SELECT unnest(items).snippet.publishedAt AS text FROM youtube_search
    UNION SELECT unnest(items).snippet.topLevelComment.snippet.publishedAt FROM youtube_threads
    UNION SELECT unnest(items).snippet.publishedAt FROM youtube_replies
    UNION SELECT CASE WHEN json_valid(line_text) THEN line_text ->> '$.run_at' END FROM landing_lines
), parsed AS (
    SELECT text, try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM written
)
SELECT text, moment AT TIME ZONE 'UTC' AS instant
FROM parsed
WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = text AND year(moment) >= 1
