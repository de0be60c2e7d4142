-- Curated rows whose title or person key is absent from the raw title and people dumps.
WITH titles AS (SELECT DISTINCT tconst AS k FROM title_basics_raw),
people AS (SELECT DISTINCT nconst AS k FROM name_basics),
refs AS (
  SELECT 'title_ratings' AS relation, 'tconst' AS column_name, tconst AS v, 't' AS target FROM title_ratings
  UNION ALL SELECT 'title_crew', 'tconst', tconst, 't' FROM title_crew
  UNION ALL SELECT 'title_akas', 'titleId', titleId, 't' FROM title_akas
  UNION ALL SELECT 'title_principals', 'tconst', tconst, 't' FROM title_principals
  UNION ALL SELECT 'title_crew', 'director', director, 'p' FROM title_crew
  UNION ALL SELECT 'title_crew', 'writer', writer, 'p' FROM title_crew
  UNION ALL SELECT 'title_principals', 'nconst', nconst, 'p' FROM title_principals
),
checks AS (
  SELECT * FROM (VALUES ('title_ratings', 'tconst'), ('title_crew', 'tconst'), ('title_akas', 'titleId'),
    ('title_principals', 'tconst'), ('title_crew', 'director'), ('title_crew', 'writer'),
    ('title_principals', 'nconst')) c(relation, column_name)
),
missing AS (
  SELECT relation, column_name, v FROM refs
  WHERE v IS NOT NULL AND (
    (target = 't' AND v NOT IN (SELECT k FROM titles WHERE k IS NOT NULL)) OR
    (target = 'p' AND v NOT IN (SELECT k FROM people WHERE k IS NOT NULL)))
)
SELECT c.relation, c.column_name, count(m.v)::BIGINT AS num_rows, count(DISTINCT m.v)::BIGINT AS num_keys
FROM checks c LEFT JOIN missing m ON c.relation = m.relation AND c.column_name = m.column_name
GROUP BY c.relation, c.column_name
