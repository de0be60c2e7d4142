-- The 10 best rated titles of every genre.
SELECT genre, rank, tconst, primaryTitle, averageRating, numVotes FROM (
  SELECT genre, tconst, primaryTitle, averageRating, numVotes,
    row_number() OVER (PARTITION BY genre ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, tconst ASC)::INTEGER AS rank
  FROM title_basics JOIN title_ratings USING (tconst)
) WHERE rank <= 10
