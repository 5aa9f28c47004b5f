-- The cleaned text of each distinct comment record.
-- uses: cleaning_stages
SELECT seq, platform_id, comment_id, clean_body FROM cleaning_stages
