-- Channels named by posts but missing from the channel table.
WITH posts AS (
  SELECT DISTINCT id, 'train' AS split, channel_id FROM posts_train
  UNION ALL
  SELECT DISTINCT id, 'test' AS split, channel_id FROM posts_test
)
SELECT channel_id, count(*)::BIGINT AS num_posts
FROM posts WHERE channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY channel_id
