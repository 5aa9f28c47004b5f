-- The subjects that each distinct record names.
-- uses: record_words
SELECT DISTINCT seq, kind, subject FROM record_words JOIN subject_words USING (word)
