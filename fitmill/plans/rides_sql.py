"""DuckDB reference queries for the ride jobs that do not fit a model."""

from fitmill.plans.common_sql import complete_rows
from fitmill.plans.rides import LABEL_AND_FEATURES

COMPLETE_DAYS = complete_rows("ride_days", LABEL_AND_FEATURES)

CORRELATION_MATRIX = f"""
WITH names AS (SELECT {list(LABEL_AND_FEATURES)} AS every_name),
pairs AS (
    SELECT column_a, unnest(every_name) AS column_b
    FROM (SELECT unnest(every_name) AS column_a, every_name FROM names)),
cells AS (
    SELECT record_no, unnest({list(LABEL_AND_FEATURES)}) AS name, unnest([{", ".join(LABEL_AND_FEATURES)}]) AS value
    FROM ({COMPLETE_DAYS})),
correlations AS (
    SELECT a.name AS column_a, b.name AS column_b, corr(a.value, b.value) AS correlation
    FROM cells a JOIN cells b USING (record_no) GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value))
SELECT * FROM pairs LEFT JOIN correlations USING (column_a, column_b)"""
