-- Posts per channel and week (Monday start) with the mean log views of training posts.
WITH posts AS (
  SELECT DISTINCT id, 'train' AS split, channel_id, date FROM posts_train
  UNION ALL
  SELECT DISTINCT id, 'test' AS split, channel_id, date FROM posts_test
),
targets AS (
  SELECT id, ln(views + 101.0) AS transformed_views
  FROM (SELECT DISTINCT id, views FROM posts_train) WHERE views IS NOT NULL AND views + 101 > 0
)
SELECT p.channel_id, CAST(date_trunc('week', p.date) AS DATE) AS week, count(*)::BIGINT AS num_posts,
  avg(t.transformed_views) AS mean_log_views
FROM posts p LEFT JOIN targets t ON t.id = p.id AND p.split = 'train'
GROUP BY p.channel_id, CAST(date_trunc('week', p.date) AS DATE)
