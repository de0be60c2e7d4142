-- Per genre: title rows rated or not, their vote-weighted rating and the best title.
WITH best AS (
  SELECT genre, primaryTitle, averageRating FROM (
    SELECT genre, primaryTitle, averageRating,
      row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, tconst ASC) AS rn
    FROM title_basics JOIN title_ratings USING (tconst)
  ) WHERE rn = 1
)
SELECT b.genre, count(*)::BIGINT AS num_films,
  (sum(r.averageRating * r.numVotes) / nullif(sum(r.numVotes), 0))::DOUBLE AS avg_weighted_rating,
  best.primaryTitle AS best_film_title, best.averageRating AS best_film_rating
FROM title_basics b LEFT JOIN title_ratings r USING (tconst) JOIN best ON best.genre IS NOT DISTINCT FROM b.genre
GROUP BY b.genre, best.primaryTitle, best.averageRating
