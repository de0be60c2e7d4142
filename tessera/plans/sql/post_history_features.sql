-- Channel history per post over training and test posts together.
WITH posts AS (
  SELECT DISTINCT id, 'train' AS split, channel_id, date FROM posts_train
  UNION ALL
  SELECT DISTINCT id, 'test' AS split, channel_id, date FROM posts_test
),
ordered AS (
  SELECT id, split, channel_id, CAST(date AS DATE) AS day, date,
    min(CAST(date AS DATE)) OVER (PARTITION BY channel_id) AS first_day,
    row_number() OVER (PARTITION BY channel_id ORDER BY CAST(date AS DATE), date, id) AS running,
    row_number() OVER (PARTITION BY channel_id, CAST(date AS DATE) ORDER BY date, id) AS in_day
  FROM posts
)
SELECT id, split, channel_id,
  CAST(day - first_day AS INTEGER) AS days_since_first_post,
  running / (day - first_day + 1)::DOUBLE AS avg_num_posts_per_day,
  CAST(in_day AS INTEGER) AS post_row_number_over_day
FROM ordered
