-- Margin loss (margin 1.0) of each sampled triplet.
WITH triplets AS ({{sample_triplets}}),
d AS (
  SELECT t.anchor_id, t.positive_id, t.negative_id,
    sqrt(list_sum(list_transform(list_zip(a.embedding, p.embedding), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))) AS d_pos,
    sqrt(list_sum(list_transform(list_zip(a.embedding, q.embedding), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE)))) AS d_neg
  FROM triplets t
  JOIN face_embeddings a ON a.id = t.anchor_id
  JOIN face_embeddings p ON p.id = t.positive_id
  JOIN face_embeddings q ON q.id = t.negative_id
)
SELECT *, greatest(d_pos - d_neg + 1.0, 0.0) AS loss FROM d
