-- Exact 5 nearest other images of each 'val' image by Euclidean distance.
WITH rows AS (SELECT id, label, embedding FROM face_embeddings WHERE split = 'val'),
pairs AS (
  SELECT a.id AS query_id, b.id AS neighbor_id, b.label AS neighbor_label,
    sqrt(list_sum(list_transform(list_zip(a.embedding, b.embedding),
      lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))) AS distance
  FROM rows a JOIN rows b ON a.id <> b.id
)
SELECT query_id, rank, neighbor_id, neighbor_label, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INTEGER AS rank FROM pairs
) WHERE rank <= 5
