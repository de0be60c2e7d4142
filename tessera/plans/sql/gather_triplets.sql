-- Label and vector of every member of each sampled triplet.
WITH triplets AS ({{sample_triplets}})
SELECT t.anchor_id, t.positive_id, t.negative_id,
  a.label AS anchor_label, p.label AS positive_label, q.label AS negative_label,
  a.embedding AS anchor_vec, p.embedding AS positive_vec, q.embedding AS negative_vec
FROM triplets t
JOIN face_embeddings a ON a.id = t.anchor_id
JOIN face_embeddings p ON p.id = t.positive_id
JOIN face_embeddings q ON q.id = t.negative_id
