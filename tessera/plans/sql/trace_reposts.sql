-- Every post with the earliest post of the same text, where that is in another channel.
WITH posts AS (
    SELECT DISTINCT 'train' AS split, id, channel_id, date, text FROM posts_train WHERE text <> ''
    UNION ALL
    SELECT DISTINCT 'test', id, channel_id, date, text FROM posts_test WHERE text <> ''
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY date, id, split) AS place FROM posts
)
SELECT p.id, p.split, p.channel_id, s.id AS source_id, s.split AS source_split, s.channel_id AS source_channel_id,
       CAST(floor(date_diff('microsecond', s.date, p.date) / 1e6) AS BIGINT) AS delay_seconds
FROM posts AS p
JOIN placed AS s ON s.text = p.text AND s.place = 1
WHERE s.channel_id <> p.channel_id
