"""DuckDB reference queries for the deterministic rating jobs."""

from fitmill.plans.common_sql import complete_rows, number

VALID_RATINGS = f"{complete_rows('ratings', ['rating'])} AND user_id IS NOT NULL AND movie_id IS NOT NULL"

CATALOGUE = "SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies"

STATUS_COUNTS = f"""
SELECT CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
            WHEN stars IS NULL THEN 'bad_rating'
            WHEN stars NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM (SELECT *, {number("rating")} AS stars FROM ratings) GROUP BY status"""

SORTED_RATINGS = f"""
SELECT row_number() OVER (ORDER BY user_id, movie_id, rated_at NULLS FIRST, rating) AS row_no, *
FROM ({VALID_RATINGS})"""

MOVIE_PROFILES = f"""
SELECT movie_id, title, genres, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating
FROM ({VALID_RATINGS}) JOIN movies USING (movie_id) GROUP BY ALL"""

MOVIE_MEANS = f"SELECT movie_id, count(*) AS n_rows, avg(rating) AS prediction FROM ({VALID_RATINGS}) GROUP BY ALL"

BASELINE_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{entity}_mean' AS baseline, count(prediction) AS n_scored, count(*) - count(prediction) AS n_dropped,
           sqrt(avg((rating - prediction) ** 2)) AS rmse,
           1 - avg((rating - prediction) ** 2) / nullif(var_pop(rating) FILTER (prediction IS NOT NULL), 0) AS r2
    FROM (SELECT rating, (sum(rating) OVER alike - rating) / nullif(count(*) OVER alike - 1, 0) AS prediction
          FROM ({VALID_RATINGS}) WINDOW alike AS (PARTITION BY {entity}_id))"""
    for entity in ("movie", "user")
)
