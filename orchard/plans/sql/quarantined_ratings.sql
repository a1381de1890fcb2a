-- Distinct rejected rating events with the first failed check as reason.
SELECT DISTINCT user_id, movie_id, rating, rated_at,
       CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'no_time'
            ELSE 'unknown_movie' END AS reason
FROM movie_ratings
WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5 OR rated_at IS NULL
   OR movie_id NOT IN (SELECT movie_id FROM movies)
   OR movie_id IS NULL
