-- Batches of 1024 sampled triplets in anchor order.
WITH triplets AS ({{sample_triplets}})
SELECT anchor_id, positive_id, negative_id, position, position // 1024 AS batch FROM (
  SELECT *, (row_number() OVER (ORDER BY anchor_id) - 1)::BIGINT AS position FROM triplets
)
