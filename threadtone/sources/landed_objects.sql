-- Each landed line, with its text as a document if it is one JSON object.
-- json_valid lets trailing commas, NaN and Infinity pass, so they are looked for outside the strings.
SELECT line_id, feed,
    CASE
        WHEN NOT json_valid(line_text) THEN NULL
        WHEN regexp_matches(regexp_replace(line_text, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf') THEN NULL
        WHEN json_type(line_text) = 'OBJECT' THEN line_text
    END AS document
FROM landing_lines
