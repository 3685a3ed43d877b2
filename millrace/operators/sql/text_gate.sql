-- Documents whose untrimmed text has at least 50 characters pass.
SELECT file_path, coalesce(length(text), 0)::BIGINT AS n_chars, coalesce(length(text) >= 50, false) AS passes
FROM doc_texts
