-- Per person over director and performer credits, counted per joined row.
SELECT p.nconst, count(*)::BIGINT AS num_films, max(r.numVotes) AS max_votes,
  (sum(r.averageRating * r.numVotes) / nullif(sum(r.numVotes), 0))::DOUBLE AS avg_weighted_rating
FROM title_basics b JOIN title_principals p USING (tconst) LEFT JOIN title_ratings r USING (tconst)
WHERE p.category IN ('director', 'actress', 'actor', 'self')
GROUP BY p.nconst
