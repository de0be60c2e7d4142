-- Stored embeddings with a wrong width, non-finite values, an identical copy or a label clash.
WITH expected AS (
  SELECT len(embedding) AS width FROM face_embeddings GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1
),
manifest AS (SELECT DISTINCT image, label, split FROM face_manifest),
checked AS (
  SELECT e.id, e.image,
    len(e.embedding) <> (SELECT width FROM expected) AS bad_width,
    coalesce(list_bool_or(list_transform(e.embedding, lambda x: isnan(x) OR isinf(x))), false) AS non_finite,
    (SELECT min(o.id) FROM face_embeddings o WHERE o.id <> e.id AND o.embedding = e.embedding) AS duplicate_of,
    coalesce((SELECT bool_or(m.label <> e.label OR m.split <> e.split) FROM manifest m WHERE m.image = e.image), false) AS label_mismatch
  FROM face_embeddings e
)
SELECT * FROM checked WHERE bad_width OR non_finite OR duplicate_of IS NOT NULL OR label_mismatch
