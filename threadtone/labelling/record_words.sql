-- Every word of each distinct record's cleaned text, with its place in the text.
-- uses: clean_comments
SELECT seq, unnest(words) AS word, generate_subscripts(words, 1) AS word_no
FROM (SELECT seq, regexp_extract_all(lower(clean_body), '[\pL\pN_]+') AS words FROM clean_comments)
