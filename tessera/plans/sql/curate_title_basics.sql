-- One row per title and genre token; exact raw repeats collapse first.
SELECT tconst, primaryTitle, unnest(string_split(genres, ',')) AS genre
FROM (SELECT DISTINCT * FROM title_basics_raw)
WHERE genres IS NOT NULL
