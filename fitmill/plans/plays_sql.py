"""DuckDB reference queries for the deterministic play count jobs."""

from fitmill.plans.common_sql import integer

_TYPED_PLAYS = f"SELECT user_id, artist_id, {integer('weight')} AS weight FROM plays"

VALID_PLAYS = f"SELECT * FROM ({_TYPED_PLAYS}) WHERE COLUMNS(*) IS NOT NULL"

_PLAYS_WITH_ARTISTS = f"({VALID_PLAYS}) JOIN artists USING (artist_id)"

NAMED_PLAYS = f"SELECT user_id, artist_id, weight, nullif(name, '') AS name, nullif(url, '') AS url FROM {_PLAYS_WITH_ARTISTS}"

WEIGHT_ZSCORES = f"""
SELECT *, avg(weight) OVER () AS mean_weight, stddev_samp(weight) OVER () AS stddev_weight,
       (weight - mean_weight) / nullif(stddev_weight, 0) AS weight_scaled
FROM ({_TYPED_PLAYS})"""

TOP_PLAYS = f"""
SELECT row_number() OVER (ORDER BY weight DESC, user_id, artist_id)::INTEGER AS rank, user_id, artist_id, name, weight
FROM {_PLAYS_WITH_ARTISTS} QUALIFY rank <= 100"""

LISTENER_TOP_ARTISTS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, artist_id)::INTEGER AS rank,
       artist_id, name, sum(weight)::BIGINT AS total_weight
FROM {_PLAYS_WITH_ARTISTS} GROUP BY user_id, artist_id, name QUALIFY rank <= 5"""

LISTENING_HISTORY = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, artist_id)::INTEGER AS rank,
       artist_id, name, weight
FROM {_PLAYS_WITH_ARTISTS} WHERE user_id IN (SELECT user_id FROM rec_requests WHERE service = 'artist')"""
