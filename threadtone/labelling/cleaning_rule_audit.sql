-- The effect of each cleaning rule per platform.
-- uses: cleaning_stages
WITH steps AS (
    SELECT platform_id, CAST(unnest(range(1, 11)) AS INTEGER) AS rule_no,
        unnest([text_0, text_1, text_2, text_3, text_4, text_5, text_6, text_7, text_8, text_9]) AS given,
        unnest([text_1, text_2, text_3, text_4, text_5, text_6, text_7, text_8, text_9, clean_body]) AS kept
    FROM cleaning_stages
)
SELECT platform_id, rule_no, count(*) FILTER (given <> kept) AS changed_records,
    CAST(sum(length(given) - length(kept)) AS BIGINT) AS removed_chars,
    count(*) FILTER (given <> '' AND kept = '') AS emptied_records
FROM steps
GROUP BY ALL
