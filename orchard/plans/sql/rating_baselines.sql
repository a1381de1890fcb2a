-- Constant-prediction baselines of the clean ratings.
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
, m AS (
    SELECT count(*) AS n, avg(rating) AS mean_rating FROM clean
), med AS (
    SELECT min(rating) AS median_rating FROM (
        SELECT rating, sum(cnt) OVER (ORDER BY rating) AS cum FROM (SELECT rating, count(*) AS cnt FROM clean GROUP BY rating)
    ) WHERE cum * 2 >= (SELECT n FROM m)
)
SELECT m.n, m.mean_rating, CAST(med.median_rating AS INTEGER) AS median_rating,
       (SELECT avg(abs(rating - med.median_rating)) FROM clean) AS mae_median,
       (SELECT sqrt(avg((rating - m.mean_rating) * (rating - m.mean_rating))) FROM clean) AS rmse_mean
FROM m, med
