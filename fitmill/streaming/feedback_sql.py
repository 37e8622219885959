"""DuckDB reference queries for the expected feedback tables after all input has been processed."""

from fitmill.plans.plays_sql import VALID_PLAYS
from fitmill.plans.ratings_sql import VALID_RATINGS

LATEST_RATINGS = f"""
SELECT * FROM ({VALID_RATINGS})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

PLAY_TOTALS = f"""
SELECT user_id, artist_id, count(*) AS n_rows, sum(weight)::BIGINT AS total_weight FROM ({VALID_PLAYS}) GROUP BY ALL"""
