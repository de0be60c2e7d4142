-- For each 'val' image, the first 5 distinct labels in order of nearest other image.
WITH rows AS (SELECT id, label, embedding FROM face_embeddings WHERE split = 'val'),
pairs AS (
  SELECT a.id AS query_id, b.id AS cand_id, b.label AS cand_label,
    sqrt(list_sum(list_transform(list_zip(a.embedding, b.embedding),
      lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))) AS distance
  FROM rows a JOIN rows b ON a.id <> b.id
),
per_label AS (
  SELECT query_id, cand_label, arg_min(cand_id, (distance, cand_id)) AS min_id, min(distance) AS distance
  FROM pairs GROUP BY query_id, cand_label
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, min_id) AS r FROM per_label
)
SELECT q.id AS query_id, q.label,
  coalesce((SELECT list(cand_label ORDER BY r) FROM ranked WHERE ranked.query_id = q.id AND r <= 5), []::BIGINT[]) AS preds
FROM rows q
