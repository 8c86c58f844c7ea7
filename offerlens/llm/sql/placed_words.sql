-- Each word of each document, with its place from 1.
SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
FROM {{document_words}}
