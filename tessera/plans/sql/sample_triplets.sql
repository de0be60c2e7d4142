-- Epoch 0, seed 0 triplets of the 'train' split by rank arithmetic over the (label, id) order.
WITH rows AS (
  SELECT id, label, row_number() OVER (ORDER BY label, id) - 1 AS pos FROM face_embeddings WHERE split = 'train'
),
stats AS (SELECT count(*) AS n, count(DISTINCT label) AS labels FROM rows),
by_label AS (SELECT label, count(*) AS c, min(pos) AS o FROM rows GROUP BY label),
picks AS (
  SELECT r.id AS anchor_id, b.c, b.o, r.pos - b.o AS rnk,
    ('0x' || substr(md5(concat_ws(':', 0, 0, r.id, 'positive')), 1, 15))::BIGINT AS h1,
    ('0x' || substr(md5(concat_ws(':', 0, 0, r.id, 'negative')), 1, 15))::BIGINT AS h2
  FROM rows r JOIN by_label b USING (label)
  WHERE b.c >= 2 AND (SELECT labels FROM stats) >= 2
),
chosen AS (
  SELECT anchor_id,
    o + (rnk + 1 + h1 % (c - 1)) % c AS ppos,
    CASE WHEN h2 % ((SELECT n FROM stats) - c) < o THEN h2 % ((SELECT n FROM stats) - c)
         ELSE h2 % ((SELECT n FROM stats) - c) + c END AS npos
  FROM picks
)
SELECT ch.anchor_id, p.id AS positive_id, q.id AS negative_id
FROM chosen ch JOIN rows p ON p.pos = ch.ppos JOIN rows q ON q.pos = ch.npos
