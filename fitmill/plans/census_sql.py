"""DuckDB reference queries for the deterministic census jobs."""

from fitmill.plans import common_sql as sql
from fitmill.plans.census import CATEGORIES, MEASURES, TEXTS

_TRIMMED_COLUMNS = ", ".join(f"ltrim({name}, ' ') AS {name}" for name in TEXTS)

CLEAN_TABLE = sql.complete_rows(
    f"(SELECT * EXCLUDE (fnlwgt) REPLACE ({_TRIMMED_COLUMNS}) FROM census)",
    MEASURES,
    TEXTS,
)

_PEOPLE_CTE = (
    f"WITH people AS ({CLEAN_TABLE}), vocabulary AS ({sql.vocabulary('people', TEXTS)})"
)

_NUMERIC_SUMMARIES = [
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, avg({name}) AS mean, stddev_samp({name}) AS stddev,
    min({name}) AS min_number, max({name}) AS max_number, NULL AS min_text, NULL AS max_text FROM people"""
    for name in MEASURES
]
_STRING_SUMMARIES = [
    f"SELECT '{name}', count(*), NULL, NULL, NULL, NULL, min({name}), max({name}) FROM people"
    for name in TEXTS
]
COLUMN_SUMMARIES = (
    f"{_PEOPLE_CTE} {' UNION ALL '.join(_NUMERIC_SUMMARIES + _STRING_SUMMARIES)}"
)

CATEGORY_INDEX = f"{_PEOPLE_CTE} SELECT * FROM vocabulary"

WORK_CLASS_ONE_HOT = f"""{_PEOPLE_CTE}
SELECT line_no, work_class, {sql.value_index("work_class")} AS work_class_index,
       {sql.one_hot_encode("work_class", -1)} AS encoded
FROM people"""

FEATURE_VECTORS = _PEOPLE_CTE + sql.sparse_vectors(
    "people",
    f"line_no, {sql.value_index('label')} AS label_index",
    [*MEASURES, *CATEGORIES],
    dict.fromkeys(CATEGORIES, 0) | {"work_class": -1},
)

BASELINE_METRICS = f"""{_PEOPLE_CTE},
commonest AS (
    SELECT education, marital_status, label AS prediction FROM people GROUP BY education, marital_status, label
    QUALIFY row_number() OVER (PARTITION BY education, marital_status ORDER BY count(*) DESC, label) = 1)
{sql.classification_summary("people JOIN commonest USING (education, marital_status)")}"""
