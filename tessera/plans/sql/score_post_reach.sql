-- Log views of each post against the median of all earlier posts of its channel.
WITH posts AS (
    SELECT DISTINCT id, channel_id, date, ln(views + 101) AS log_views FROM posts_train WHERE views + 101 > 0
), placed AS (
    SELECT *, count(*) OVER before AS num_history, median(log_views) OVER before AS typical_log_views
    FROM posts
    WINDOW before AS (PARTITION BY channel_id ORDER BY date
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT id, channel_id, num_history, typical_log_views, log_views - typical_log_views AS lift FROM placed
