-- Rated title rows with rating at least 4 per genre and their largest vote count.
SELECT genre, count(*)::BIGINT AS num_films, max(numVotes) AS max_num_votes
FROM title_basics JOIN title_ratings USING (tconst)
WHERE averageRating >= 4
GROUP BY genre
