-- Title rows per genre and whole-number rating band (NULL band: no usable rating).
SELECT b.genre, CAST(floor(r.averageRating) AS INTEGER) AS rating_band, count(*)::BIGINT AS num_films
FROM title_basics b LEFT JOIN title_ratings r USING (tconst)
GROUP BY b.genre, CAST(floor(r.averageRating) AS INTEGER)
