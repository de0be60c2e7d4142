-- Raw rating rows whose non-NULL rating or vote text does not convert.
WITH typed AS (
  SELECT r.tconst, r.averageRating, r.numVotes,
    r.averageRating IS NOT NULL AND NOT coalesce(
      regexp_full_match(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND TRY_CAST(regexp_replace(r.averageRating, '^\s+|\s+$', '', 'g') AS DECIMAL(3, 1)) IS NOT NULL, false) AS bad_rating,
    r.numVotes IS NOT NULL AND NOT coalesce(
      regexp_full_match(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
      AND TRY_CAST(regexp_replace(r.numVotes, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL, false) AS bad_votes
  FROM (SELECT DISTINCT * FROM title_ratings_raw) r
)
SELECT tconst, averageRating, numVotes,
  CASE WHEN bad_rating AND bad_votes THEN 'both' WHEN bad_rating THEN 'rating' ELSE 'votes' END AS reason
FROM typed WHERE bad_rating OR bad_votes
