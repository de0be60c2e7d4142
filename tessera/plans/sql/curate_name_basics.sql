-- People, copied unchanged.
SELECT DISTINCT * FROM name_basics_raw
