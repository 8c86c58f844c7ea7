WITH RECURSIVE shingles AS (
  SELECT DISTINCT doc_id,
         translate(concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
  FROM {{placed_words}}
  QUALIFY place < n_words OR n_words = 1
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
  SELECT one, other
  FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
  SELECT doc_id, doc_id AS target FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
