-- Per channel and week: posts, mean log views, and both against the week just before.
WITH posts AS (
    SELECT DISTINCT 'train' AS split, id, channel_id, date, views FROM posts_train
    UNION ALL
    SELECT DISTINCT 'test', id, channel_id, date, NULL FROM posts_test
), weeks AS (
    SELECT channel_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS num_posts,
           avg(CASE WHEN views + 101 > 0 THEN ln(views + 101) END) AS mean_log_views
    FROM posts GROUP BY ALL
)
SELECT w.channel_id, w.week, w.num_posts, w.mean_log_views,
       CASE WHEN w.week > min(w.week) OVER (PARTITION BY w.channel_id) THEN w.num_posts - coalesce(b.num_posts, 0) END AS posts_change,
       w.mean_log_views - b.mean_log_views AS log_views_change
FROM weeks AS w
LEFT JOIN weeks AS b ON b.channel_id = w.channel_id AND b.week = w.week - 7
