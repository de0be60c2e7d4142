-- Sampled triplets with a wrong positive or negative label, or an unknown id.
WITH triplets AS ({{sample_triplets}}),
labelled AS (
  SELECT t.*, a.label AS al, p.label AS pl, q.label AS nl
  FROM triplets t
  LEFT JOIN face_embeddings a ON a.id = t.anchor_id
  LEFT JOIN face_embeddings p ON p.id = t.positive_id
  LEFT JOIN face_embeddings q ON q.id = t.negative_id
)
SELECT count(*)::BIGINT AS num_triplets,
  count_if(pl <> al OR positive_id = anchor_id)::BIGINT AS bad_positive,
  count_if(nl = al)::BIGINT AS bad_negative,
  count_if(al IS NULL OR pl IS NULL OR nl IS NULL)::BIGINT AS missing
FROM labelled
