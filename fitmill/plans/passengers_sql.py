"""DuckDB reference queries for the deterministic passenger jobs."""

from fitmill.plans import common_sql as sql
from fitmill.plans.passengers import NUMERIC_COLUMNS, FEATURES

_POINTS_CTE = f"""
WITH RECURSIVE complete AS ({sql.complete_rows("passengers", NUMERIC_COLUMNS, ["sex", "embarked"])}),
vocabulary AS ({sql.vocabulary("complete", ["sex", "embarked"])}),
points AS MATERIALIZED (
    SELECT passenger_id, {", ".join(NUMERIC_COLUMNS)}, {sql.value_index("sex")} AS gender,
           {sql.value_index("embarked")} AS boarded
    FROM complete)"""

POINTS = f"{_POINTS_CTE} SELECT * FROM points"

_MEANS = ", ".join(f"avg({name}) AS mean_{name}" for name in FEATURES)
_DISTANCE_TO_MEAN = " + ".join(f"({name} - mean_{name}) ** 2" for name in FEATURES)

CLASS_PROFILE = _POINTS_CTE + " UNION ALL ".join(
    f"""SELECT pclass, '{name}' AS feature, count(*) AS n_rows, avg({name}) AS class_mean,
    (SELECT avg({name}) FROM points) AS overall_mean FROM points GROUP BY pclass"""
    for name in FEATURES
    if name != "pclass"
)

CLASS_SILHOUETTES = f"""{_POINTS_CTE},
classes AS (
    SELECT pclass AS class, count(*) AS size, {_MEANS}, {" + ".join(f"var_pop({name})" for name in FEATURES)} AS variance
    FROM points GROUP BY pclass),
distances AS (
    SELECT pclass,
           (SELECT ({_DISTANCE_TO_MEAN} + variance) * size / nullif(size - 1, 0)
            FROM classes WHERE class = pclass) AS a,
           (SELECT min({_DISTANCE_TO_MEAN} + variance) FROM classes WHERE class <> pclass) AS b
    FROM points),
scores AS (
    SELECT pclass, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
    FROM distances)
SELECT pclass, count(*) AS n_rows, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY pclass"""

REFINED_SEGMENTS = f"""{_POINTS_CTE},
segments AS (
    SELECT 0 AS n_moves, 2 * ((fare > 15)::INTEGER + (fare > 50)::INTEGER + (fare > 150)::INTEGER) + (age > 30)::INTEGER
           AS cluster, count(*) AS n_rows, {_MEANS}
    FROM points GROUP BY cluster
    UNION ALL
    SELECT nearest.n_moves + 1, nearest.cluster, count(*), {_MEANS}
    FROM (SELECT *, (SELECT min(struct_pack(distance := {_DISTANCE_TO_MEAN}, cluster, n_moves))
                     FROM segments) AS nearest
          FROM points)
    WHERE nearest.n_moves < 20 GROUP BY ALL)
SELECT * EXCLUDE (n_moves) FROM segments WHERE n_moves = 20"""
