-- Latest valid rating per user and movie.
WITH valid AS (
    SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
    WHERE rating BETWEEN 1 AND 5 AND rated_at IS NOT NULL
      AND movie_id IN (SELECT movie_id FROM movies)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM valid
), clean AS (
    SELECT user_id, movie_id, rating, rated_at FROM ranked WHERE rn = 1
)
SELECT * FROM clean
