-- One row per title, director token and writer token; a NULL list on either side drops the title.
SELECT tconst, director, unnest(string_split(writers, ',')) AS writer
FROM (
  SELECT tconst, unnest(string_split(directors, ',')) AS director, writers
  FROM (SELECT DISTINCT * FROM title_crew_raw)
  WHERE directors IS NOT NULL AND writers IS NOT NULL
)
