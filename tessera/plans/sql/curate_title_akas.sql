-- Regional titles, copied unchanged.
SELECT DISTINCT * FROM title_akas_raw
