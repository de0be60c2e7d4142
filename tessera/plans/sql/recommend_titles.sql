-- The ten titles that share the largest part of their people with each title.
WITH credits AS (
    SELECT DISTINCT tconst, nconst FROM title_principals_raw
), sizes AS (
    SELECT tconst, count(*) AS people FROM credits GROUP BY tconst
), pairs AS (
    SELECT a.tconst, b.tconst AS similar_tconst, count(*) AS num_shared
    FROM credits AS a JOIN credits AS b ON a.nconst = b.nconst AND a.tconst <> b.tconst
    GROUP BY ALL
), scored AS (
    SELECT p.*, num_shared / (s.people + t.people - num_shared) AS similarity
    FROM pairs AS p JOIN sizes AS s ON s.tconst = p.tconst JOIN sizes AS t ON t.tconst = p.similar_tconst
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, num_shared DESC, similar_tconst) AS rank
    FROM scored
)
SELECT tconst, rank::INTEGER AS rank, similar_tconst, num_shared, similarity FROM ranked WHERE rank <= 10
