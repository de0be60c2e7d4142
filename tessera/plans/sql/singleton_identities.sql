-- Training labels with exactly one image.
SELECT label, min(id) AS image_id FROM face_embeddings WHERE split = 'train'
GROUP BY label HAVING count(*) = 1
