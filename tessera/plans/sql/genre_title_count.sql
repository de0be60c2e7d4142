-- Title rows whose genre is exactly 'Comedy'.
SELECT genre, count(*)::BIGINT AS num_films FROM title_basics WHERE genre = 'Comedy' GROUP BY genre
