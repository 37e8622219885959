"""DuckDB reference queries for the deterministic autos jobs."""

from fitmill.plans import common_sql as sql
from fitmill.plans.autos import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    OTHER_STRING_COLUMNS,
)
from fitmill.sources.catalog import AUTOS

_FEATURES = (
    "make num_of_doors body_style drive_wheels wheel_base curb_weight num_of_cylinders engine_size horsepower peak_rpm"
).split()

PREVIEW = "SELECT * FROM autos ORDER BY line_no LIMIT 5"

_IS_READABLE = {
    name: (
        "true"
        if name in CATEGORICAL_COLUMNS + OTHER_STRING_COLUMNS
        else f"{sql.number(name)} IS NOT NULL"
    )
    for name in AUTOS.columns
    if name != "line_no"
}
MISSING_BY_COLUMN = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS n_null,
           count(*) FILTER ({name} = '?') AS n_marker,
           count(*) FILTER ({name} <> '?' AND NOT ({is_parseable})) AS n_malformed,
           count(*) FILTER ({name} <> '?' AND {is_parseable}) AS n_valid
    FROM autos""" for name, is_parseable in _IS_READABLE.items())

CLEAN_TABLE = f"""
SELECT line_no, price, {", ".join(_FEATURES)} FROM ({sql.complete_rows("autos", ["price", *NUMERIC_COLUMNS], CATEGORICAL_COLUMNS)})"""

FEATURE_VECTORS = f"""
WITH cars AS ({CLEAN_TABLE}), vocabulary AS ({sql.vocabulary("cars", CATEGORICAL_COLUMNS)}),
measured AS ({sql.complete_rows("autos", NUMERIC_COLUMNS)})
{sql.sparse_vectors("measured", "line_no", _FEATURES, dict.fromkeys(CATEGORICAL_COLUMNS, 1))}"""
