-- Credits with ordering as int.
SELECT
  tconst,
  CASE WHEN regexp_full_match(regexp_replace(ordering, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(ordering, '^\s+|\s+$', '', 'g') AS INTEGER) END AS ordering,
  nconst, category, job, characters
FROM (SELECT DISTINCT * FROM title_principals_raw)
