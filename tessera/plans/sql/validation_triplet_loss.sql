-- Mean margin loss of seed 0, epoch 0 triplets sampled from the 'val' split.
WITH triplets AS ({{sample_triplets:val}}),
losses AS (
  SELECT greatest(
      sqrt(list_sum(list_transform(list_zip(a.embedding, p.embedding), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE))))
      - sqrt(list_sum(list_transform(list_zip(a.embedding, q.embedding), lambda x: (x[1]::DOUBLE - x[2]::DOUBLE) * (x[1]::DOUBLE - x[2]::DOUBLE))))
      + 1.0, 0.0) AS loss
  FROM triplets t
  JOIN face_embeddings a ON a.id = t.anchor_id
  JOIN face_embeddings p ON p.id = t.positive_id
  JOIN face_embeddings q ON q.id = t.negative_id
)
SELECT count(*)::BIGINT AS num_triplets, avg(loss)::DOUBLE AS mean_loss FROM losses
