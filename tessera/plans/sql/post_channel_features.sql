-- Channel metadata and users' activity per post; missing values are 0.
WITH posts AS (
  SELECT DISTINCT id, 'train' AS split, channel_id FROM posts_train
  UNION ALL
  SELECT DISTINCT id, 'test' AS split, channel_id FROM posts_test
)
SELECT p.id, p.split, p.channel_id,
  coalesce(c.is_private, 0)::INTEGER AS is_private,
  coalesce(c.post_count, 0)::BIGINT AS post_count,
  coalesce(c.user_count, 0)::BIGINT AS user_count,
  coalesce(CASE WHEN c.user_count <> 0 THEN c.post_count::DOUBLE / c.user_count END, 0.0) AS users_activity
FROM posts p LEFT JOIN channels c ON c.channel_id = p.channel_id
