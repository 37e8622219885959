"""DuckDB reference queries for the cross-dataset reports that have exact results."""

from fitmill.plans import autos_sql, census_sql, passengers, rides_sql
from fitmill.plans.common_sql import complete_rows, integer, number

_COMPLETE_ROWS = {
    "autos": autos_sql.CLEAN_TABLE,
    "census": census_sql.CLEAN_TABLE,
    "passengers": complete_rows(
        "passengers", passengers.NUMERIC_COLUMNS, ["sex", "embarked"]
    ),
    "ride_days": rides_sql.COMPLETE_DAYS,
}
CLEANING_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, *, n_raw - n_complete AS n_dropped
    FROM (SELECT (SELECT count(*) FROM {table}) AS n_raw, count(*) AS n_complete FROM ({query}))"""
    for table, query in _COMPLETE_ROWS.items()
)

FEEDBACK_DISTRIBUTIONS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS measure, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS stddev,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM (SELECT {parse(column)}::DOUBLE AS value FROM {table})"""
    for table, column, parse in (
        ("ratings", "rating", number),
        ("plays", "weight", integer),
    )
)
