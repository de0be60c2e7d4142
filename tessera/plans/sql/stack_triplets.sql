-- One row per member and role of each sampled triplet.
WITH triplets AS ({{sample_triplets}}),
roles AS (
  SELECT anchor_id, 'anchor' AS role, anchor_id AS id FROM triplets
  UNION ALL SELECT anchor_id, 'positive', positive_id FROM triplets
  UNION ALL SELECT anchor_id, 'negative', negative_id FROM triplets
)
SELECT r.anchor_id, r.role, r.id, e.label, e.embedding FROM roles r JOIN face_embeddings e ON e.id = r.id
