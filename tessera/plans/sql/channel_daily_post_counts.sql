-- Distinct posts per channel and calendar day over both tables.
WITH posts AS (
  SELECT DISTINCT id, 'train' AS split, channel_id, date FROM posts_train
  UNION ALL
  SELECT DISTINCT id, 'test' AS split, channel_id, date FROM posts_test
)
SELECT channel_id, CAST(date AS DATE) AS day, count(*)::BIGINT AS num_posts
FROM posts GROUP BY channel_id, CAST(date AS DATE)
