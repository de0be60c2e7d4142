-- Ratings as decimal(3,1) and votes as int; text that is not a plain number becomes NULL.
SELECT
  tconst,
  CASE WHEN regexp_full_match(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(regexp_replace(averageRating, '^\s+|\s+$', '', 'g') AS DECIMAL(3, 1)) END AS averageRating,
  CASE WHEN regexp_full_match(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(numVotes, '^\s+|\s+$', '', 'g') AS INTEGER) END AS numVotes
FROM (SELECT DISTINCT * FROM title_ratings_raw)
