-- The best rated 'Comedy' title.
SELECT genre, tconst, primaryTitle, averageRating, numVotes
FROM title_basics JOIN title_ratings USING (tconst)
WHERE genre = 'Comedy'
ORDER BY averageRating DESC NULLS LAST, numVotes DESC NULLS LAST, tconst ASC
LIMIT 1
