WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
  SELECT item_id::VARCHAR AS item_id, words, least(len(words), 13) AS size
  FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), item_runs AS (
  SELECT item_id, unnest(list_transform(range(1, len(words) - size + 2),
                                        lambda i: array_to_string(words[i:i + size - 1], ' '))) AS run
  FROM items
), document_runs AS (
  SELECT doc_id, size, start, string_agg(word, ' ') OVER (
           PARTITION BY doc_id, size ORDER BY start
           ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS run
  FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS start
        FROM texts WHERE doc_id IS NOT NULL),
       (SELECT DISTINCT size FROM items)
  QUALIFY start + size - 1 <= n_words
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item_id)) AS ids
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM document_runs JOIN item_runs USING (run))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
