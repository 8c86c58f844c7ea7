WITH texts AS {{document_words}}, runs AS (
  SELECT doc_id, place AS start, string_agg(word, ' ') OVER (
           PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
  FROM {{placed_words}}
  QUALIFY place + 19 <= n_words
), covered AS (
  SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place
  FROM (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1)
), kept AS (
  SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
  FROM {{placed_words}}
  ANTI JOIN covered USING (doc_id, place)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
