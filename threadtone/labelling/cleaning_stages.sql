-- Each distinct comment record with its text before cleaning and after each of the ten rules.
SELECT *, coalesce(body, '') AS text_0,
    regexp_replace(text_0, '\[([^\]]+)\]\(https?://[^\t-\r\x1c-\x1f\x85\pZ]+\)', '\1', 'g') AS text_1,
    regexp_replace(text_1, 'https?://[^\t-\r\x1c-\x1f\x85\pZ]+', '', 'g') AS text_2,
    regexp_replace(text_2, '\\?>[\t-\r\x1c-\x1f\x85\pZ]*', '', 'g') AS text_3,
    regexp_replace(text_3, 'u/[\pL\pN_]+', '', 'g') AS text_4,
    regexp_replace(text_4, '[\x{200b}\x{200c}\x{200d}\x{2060}]', '', 'g') AS text_5,
    regexp_replace(text_5, '@[\pL\pN_]+', '', 'g') AS text_6,
    regexp_replace(text_6, '@@[\pL\pN_]+', '', 'g') AS text_7,
    replace(text_7, chr(160), ' ') AS text_8,
    regexp_replace(text_8, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g') AS text_9,
    trim(text_9, ' ') AS clean_body
FROM (SELECT DISTINCT * FROM comment_records)
