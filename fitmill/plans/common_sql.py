"""DuckDB SQL fragments shared by the reference queries of several datasets."""

from collections.abc import Mapping, Sequence


def number(text: str) -> str:
    """Build an expression that parses `text` as a double, or yields null if it is not a finite number."""
    is_numeric = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END)"


def integer(text: str) -> str:
    """Build an expression that parses `text` as a 32-bit integer, or yields null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({text}) AS INTEGER) END)"


def complete_rows(
    table: str, numeric_columns: Sequence[str], string_columns: Sequence[str] = ()
) -> str:
    """Build a query for rows with finite `numeric_columns` (cast to double) and no missing `string_columns`."""
    casts = ", ".join(f"{number(name)} AS {name}" for name in numeric_columns)
    predicates = [f"{name} IS NOT NULL" for name in numeric_columns] + [
        f"{name} <> '?'" for name in string_columns
    ]
    return f"SELECT * FROM (SELECT * REPLACE ({casts}) FROM {table}) WHERE {' AND '.join(predicates)}"


def vocabulary(table: str, columns: Sequence[str]) -> str:
    """Build a query that counts each column's values and indexes them from 0 by descending frequency, then value."""
    unpivoted = " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name} AS value FROM {table}"
        for name in columns
    )
    return f"""
    SELECT column_name, value, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS value_index
    FROM ({unpivoted}) GROUP BY column_name, value"""


def value_index(column: str) -> str:
    """Build a subquery that looks up the index of the row's `column` value in the `vocabulary` table."""
    return f"(SELECT value_index FROM vocabulary WHERE column_name = '{column}' AND value = {column})"


def category_count(column: str) -> str:
    """Build a subquery that counts the categories of `column` in the `vocabulary` table."""
    return f"(SELECT count(*) FROM vocabulary WHERE column_name = '{column}')"


def one_hot_encode(column: str, extra_slots: int) -> str:
    """Build a one-hot list expression sized to the category count plus `extra_slots`. Unseen values are indexed last."""
    index = f"coalesce({value_index(column)}, {category_count(column)})"
    zero = "0::DOUBLE"
    one_hot_prefix = (
        f"list_append(list_resize([]::DOUBLE[], {index}, {zero}), 1::DOUBLE)"
    )
    return f"list_resize({one_hot_prefix}, {category_count(column)} + {extra_slots}, {zero})"


def sparse_vectors(
    table: str, keys: str, features: Sequence[str], extra_slots: Mapping[str, int]
) -> str:
    """Build a query for `keys`, `width`, `slots` and `slot_values`, one-hot encoding the features in `extra_slots`."""
    feature_exprs = [
        one_hot_encode(name, extra_slots[name]) if name in extra_slots else f"[{name}]"
        for name in features
    ]
    return f"""
    SELECT * EXCLUDE (dense), len(dense)::INTEGER AS width,
           [slot::INTEGER FOR slot IN range(len(dense)) IF dense[slot + 1] <> 0] AS slots,
           [entry FOR entry IN dense IF entry <> 0] AS slot_values
    FROM (SELECT {keys}, flatten([{", ".join(feature_exprs)}]) AS dense FROM {table})"""


def class_counts(table: str) -> str:
    """Build a query for per-class `n_true`, `n_predicted` and `n_correct` from `label` and `prediction`."""
    return f"""
    SELECT class AS label, count(*) FILTER (label = class) AS n_true,
           count(*) FILTER (prediction = class) AS n_predicted, count(*) FILTER (label = prediction) AS n_correct
    FROM (SELECT label, prediction, unnest(list_distinct([label, prediction])) AS class FROM {table})
    GROUP BY class"""


def classification_summary(table: str) -> str:
    """Build a query for `n_rows`, `n_correct`, `accuracy` and `weighted_f1` from `label` and `prediction`."""
    return f"""
    SELECT coalesce(sum(n_true), 0)::BIGINT AS n_rows, coalesce(sum(n_correct), 0)::BIGINT AS n_correct,
           sum(n_correct) / sum(n_true) AS accuracy,
           sum(n_true * (2 * n_correct / (n_true + n_predicted))) / sum(n_true) AS weighted_f1
    FROM ({class_counts(table)})"""
