-- 'Comedy' titles whose director also wrote them, with each 'RU' regional title.
SELECT b.genre, n.primaryName, b.primaryTitle, a.title
FROM title_basics b
JOIN title_crew c ON c.tconst = b.tconst AND c.director = c.writer
JOIN name_basics n ON n.nconst = c.director
JOIN title_akas a ON a.titleId = b.tconst AND a.region = 'RU'
WHERE b.genre = 'Comedy'
