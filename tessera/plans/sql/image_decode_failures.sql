-- Listed images that are missing or do not decode, and files nobody lists.
WITH manifest AS (SELECT DISTINCT image, label, split FROM face_manifest),
files AS (
  SELECT CASE WHEN contains(origin, '/') THEN regexp_extract(origin, '[^/]*$') END AS name,
    regexp_extract(origin, '[^/]*$') AS last_part, image AS img
  FROM face_pixels
),
listed AS (
  SELECT m.image, m.label, m.split, f.img FROM manifest m LEFT JOIN files f ON f.name = m.image
)
SELECT image, label, split,
  CASE WHEN img IS NULL THEN 'missing' ELSE 'corrupt' END AS reason
FROM listed
WHERE img IS NULL OR NOT (img.height > 0 AND img.width > 0 AND img.nChannels > 0
  AND octet_length(img.data) = img.height * img.width * img.nChannels)
UNION ALL
SELECT last_part, NULL::BIGINT, NULL::VARCHAR, 'unlisted' FROM files
WHERE name IS NULL OR name NOT IN (SELECT image FROM manifest)
