"""Parse a `line` column into labelled feature vectors. Malformed lines never fail the job."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import with_expensive_column
from fitmill.functions.fields import (
    NUMBER_PATTERN,
    all_finite,
    comma_separated_pattern,
    full_match_pattern,
)

OK = "ok"
MAX_INDEX = 2**31 - 1


def _with_parsed_numbers(lines_df: DataFrame, csv_text: Column) -> DataFrame:
    """Parse the comma-separated numbers in `csv_text` into the array column `_numbers`."""
    return with_expensive_column(
        lines_df, "_numbers", F.split(csv_text, ",").try_cast("array<double>")
    )


def split_fields(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Explode lines into one row per field, with a 0-based `field_no` and the raw `field`. Empty fields are kept."""
    fields = F.posexplode(F.split("line", re.escape(separator), -1)).alias(
        "field_no", "field"
    )
    return lines_df.select("*", fields).drop("line")


def parse_dense_lines(
    lines_df: DataFrame, n_features: int, classes: Sequence[int]
) -> DataFrame:
    """Parse comma-separated lines of a label followed by features, adding `status`, `label` and `features`.

    The status is the first match among `blank`, `field_count`, `bad_number`, `bad_label` and `ok`. The label and
    features are null unless the status is `ok`.
    """
    line, numbers = F.col("line"), F.col("_numbers")
    is_well_formed = line.rlike(
        full_match_pattern(comma_separated_pattern(NUMBER_PATTERN, 1 + n_features))
    )
    parsed_df = _with_parsed_numbers(lines_df, F.when(is_well_formed, line))

    has_valid_numbers = numbers.isNotNull() & all_finite(numbers)
    is_valid = has_valid_numbers & numbers[0].isin(list(classes))
    status = (
        F.when(is_valid, OK)
        .when(has_valid_numbers, "bad_label")
        .when(line.isNull() | (F.trim(line) == ""), "blank")
        .when(
            F.size(F.split(line, ",", n_features + 2)) != n_features + 1, "field_count"
        )
        .otherwise("bad_number")
    )
    return parsed_df.withColumns(
        {
            "status": status,
            "label": F.when(is_valid, numbers[0].try_cast("int")),
            "features": F.when(is_valid, F.slice(numbers, 2, n_features)),
        }
    ).drop("_numbers")


def parse_sparse_lines(
    lines_df: DataFrame, n_features: int, classes: Sequence[int]
) -> DataFrame:
    """Parse LIBSVM lines (`label index:value ...`), adding `label` and dense `features` and dropping invalid lines.

    Indices are 1-based and must be strictly increasing; omitted features are 0. Spark's built-in LIBSVM reader fails
    on the first malformed line and cannot retain a key column. For more than a few hundred features, use
    `parse_sparse_entries`.
    """
    # One optional capture group per index, in order, validates the line and positions each feature in a single match.
    entries_pattern = "".join(
        f"(?: ++0*+{index}:({NUMBER_PATTERN}))?+" for index in range(1, n_features + 1)
    )
    pattern = full_match_pattern(f"({NUMBER_PATTERN}){entries_pattern}")
    csv_with_blanks = F.regexp_replace(
        "line", pattern, ",".join(f"${group}" for group in range(1, n_features + 2))
    )
    parsed_df = _with_parsed_numbers(
        lines_df.filter(F.col("line").rlike(pattern)),
        F.regexp_replace(csv_with_blanks, ",(?=,|$)", ",0"),
    )

    numbers = F.col("_numbers")
    return parsed_df.filter(
        numbers[0].isin(list(classes)) & all_finite(numbers)
    ).select(
        *lines_df.columns,
        numbers[0].try_cast("int").alias("label"),
        F.slice(numbers, 2, n_features).alias("features"),
    )


def parse_sparse_entries(lines_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Parse LIBSVM lines with any number of features, dropping invalid lines.

    Adds `label` and `features`, a map from index to value that holds only the non-zero features.
    """
    is_well_formed = F.col("line").rlike(
        full_match_pattern(f"{NUMBER_PATTERN}(?: ++[0-9]++:{NUMBER_PATTERN})*+")
    )
    parsed_df = _with_parsed_numbers(
        lines_df.filter(is_well_formed), F.regexp_replace(F.trim("line"), "[ :]+", ",")
    )

    numbers = F.col("_numbers")
    indices = F.col("_indices")
    parsed_df = with_expensive_column(
        parsed_df, "_indices", F.filter(numbers, lambda _, pos: pos % 2 == 1)
    )
    values = F.filter(numbers, lambda _, pos: (pos % 2 == 0) & (pos > 0))
    is_increasing = F.transform(
        indices,
        lambda index, pos: index > F.coalesce(F.get(indices, pos - 1), F.lit(0)),
    )
    has_valid_indices = ~F.array_contains(is_increasing, False) & (
        F.coalesce(F.array_max(indices), F.lit(0)) <= MAX_INDEX
    )
    features = F.map_filter(
        F.map_from_arrays(indices.cast("array<int>"), values),
        lambda _, value: value != 0,
    )
    return parsed_df.filter(
        numbers[0].isin(list(classes)) & all_finite(numbers) & has_valid_indices
    ).select(
        *lines_df.columns,
        numbers[0].try_cast("int").alias("label"),
        features.alias("features"),
    )


def explode_vector(df: DataFrame, column: str = "features") -> DataFrame:
    """Explode an array column into one row per element, with a 1-based `feature` index and its `value`."""
    exploded_df = df.select("*", F.posexplode(column).alias("feature", "value")).drop(
        column
    )
    return exploded_df.withColumn("feature", F.col("feature") + 1)
