-- Title rows per exact genre value.
SELECT genre, count(*)::BIGINT AS num_films FROM title_basics GROUP BY genre
