-- The ten words of each channel with the highest share of its posts times rarity among channels.
WITH posts AS (
    SELECT DISTINCT 'train' AS split, id, channel_id, text FROM posts_train
    UNION ALL
    SELECT DISTINCT 'test', id, channel_id, text FROM posts_test
), pieces AS (
    SELECT split, id, channel_id, unnest(regexp_split_to_array(text, '[\s\p{Z}\x0B\x{85}]+')) AS piece FROM posts
), words AS (
    SELECT DISTINCT split, id, channel_id, unnest(regexp_extract_all(lower(piece), '[\p{L}\p{M}]+')) AS word
    FROM pieces WHERE NOT contains(lower(piece), 'http')
), sizes AS (
    SELECT channel_id, count(DISTINCT (split, id)) AS posts FROM words GROUP BY channel_id
), counts AS (
    SELECT channel_id, word, count(*) AS num_posts, count(*) OVER (PARTITION BY word) AS users
    FROM words GROUP BY channel_id, word
), scored AS (
    SELECT channel_id, word, num_posts,
           round(num_posts / posts * ln((SELECT count(*) FROM sizes) / users), 6) AS score
    FROM counts JOIN sizes USING (channel_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0
)
SELECT channel_id, rank::INTEGER AS rank, word, num_posts, score FROM ranked WHERE rank <= 10
