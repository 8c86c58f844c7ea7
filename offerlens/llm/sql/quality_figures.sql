WITH texts AS (
  SELECT *, list_filter(string_split(text, chr(10)),
                        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM {{document_words}}
), runs AS (
  SELECT doc_id, place AS start, string_agg(word, ' ') OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
  FROM {{placed_words}}
  QUALIFY place + 7 <= n_words
), covered AS (
  SELECT DISTINCT doc_id, unnest(range(start, start + 8)) AS place
  FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
), repeats AS (
  SELECT doc_id, count(*) AS n FROM covered GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
