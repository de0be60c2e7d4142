-- The 700 largest-loss triplets of each batch of 1024.
WITH triplets AS ({{sample_triplets}}),
batched AS (
  SELECT *, (row_number() OVER (ORDER BY anchor_id) - 1) // 1024 AS batch FROM triplets
),
scored AS (
  SELECT b.batch, b.anchor_id, b.positive_id, b.negative_id,
    greatest(
      sqrt(list_sum(list_transform(list_zip(a.embedding, p.embedding), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE))))
      - sqrt(list_sum(list_transform(list_zip(a.embedding, q.embedding), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE))))
      + 1.0, 0.0) AS loss
  FROM batched b
  JOIN face_embeddings a ON a.id = b.anchor_id
  JOIN face_embeddings p ON p.id = b.positive_id
  JOIN face_embeddings q ON q.id = b.negative_id
)
SELECT batch::BIGINT AS batch, anchor_id, positive_id, negative_id, loss, hard_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY loss DESC, anchor_id)::INTEGER AS hard_rank FROM scored
) WHERE hard_rank <= 700
