"""DuckDB reference queries for the expected monitoring metrics after all input has been processed."""

from fitmill.plans.common_sql import classification_summary
from fitmill.plans.ratings_sql import MOVIE_MEANS, VALID_RATINGS
from fitmill.plans.wine_sql import STANDARD_TREE_PREDICTIONS

WINE_ACCURACY = f"""
SELECT n_rows AS n_scored, (SELECT count(*) FROM wine_lines) - n_rows AS n_rejected, n_correct, accuracy, weighted_f1
FROM ({classification_summary(f"({STANDARD_TREE_PREDICTIONS})")})"""

RATING_ERROR_BY_MONTH = f"""
SELECT date_trunc('month', DATE '1970-01-01' + (rated_at // 86400)::INTEGER)::DATE AS month_start, count(*) AS n_rows,
       avg(rating) AS mean_rating, avg(prediction) AS mean_prediction, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM ({VALID_RATINGS}) JOIN ({MOVIE_MEANS}) USING (movie_id)
WHERE rated_at >= 0 AND rated_at < epoch(DATE '10000-01-01') GROUP BY month_start"""
