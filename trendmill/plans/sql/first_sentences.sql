-- Every summary cut just after its second sentence end ('.', '!' or '?' before white space or the end).
SELECT lang, title,
       CASE WHEN text IS NULL THEN NULL
            WHEN regexp_matches(text, '(?s)^.*?[.!?](\s|$).*?[.!?](\s|$)')
                THEN regexp_extract(text, '(?s)^(.*?[.!?](?:\s|$).*?[.!?])(?:\s|$)', 1)
            ELSE text END AS summary
FROM summaries
