-- Leave-one-out top-1 and top-5 label retrieval accuracy on the 'val' split.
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
),
hits AS (
  SELECT q.id,
    coalesce(bool_or(rk.cand_label = q.label AND rk.r <= 1), false) AS hit1,
    coalesce(bool_or(rk.cand_label = q.label AND rk.r <= 5), false) AS hit5
  FROM rows q LEFT JOIN ranked rk ON rk.query_id = q.id
  GROUP BY q.id
)
SELECT 1 AS n, count(*)::BIGINT AS num_queries, avg(hit1::INTEGER)::DOUBLE AS accuracy FROM hits
UNION ALL
SELECT 5, count(*)::BIGINT, avg(hit5::INTEGER)::DOUBLE FROM hits
