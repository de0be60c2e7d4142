-- Post ids on more than one row of their table.
SELECT 'posts_train' AS table_name, id, count(*)::BIGINT AS num_rows,
  count(DISTINCT (id, channel_id, date, text, views))::BIGINT AS num_distinct
FROM posts_train GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'posts_test', id, count(*)::BIGINT, count(DISTINCT (id, channel_id, date, text))::BIGINT
FROM posts_test GROUP BY id HAVING count(*) > 1
