from pyspark.sql import functions as F

from fitmill.functions.vectors import (
    constant_array,
    dot,
    one_hot,
    squared_distance,
    weighted_sum,
)
from tests.awkward_rows import EDGE_CASE_STRINGS


def test_constant_array_preserves_exact_values(spark):
    numbers = [0.1 + 0.2, -1e-300, 1.7e308]
    row = (
        spark.range(1)
        .select(
            constant_array(EDGE_CASE_STRINGS, "string"),
            constant_array(numbers, "double"),
        )
        .first()
    )
    assert tuple(row) == (EDGE_CASE_STRINGS, numbers)


def test_arithmetic_handles_special_characters_in_column_names(spark):
    df = spark.sql(
        "SELECT 2D AS `wheel-base`, 3 AS `a``b`, array(1D, 2D) AS u, array(3D, -4D) AS v"
    )
    columns = ["wheel-base", "a`b"]
    result_df = df.select(
        weighted_sum(columns, [0.5, -2], 10),
        squared_distance(columns, [-1, 7]),
        dot("u", "v", 2),
    )
    assert tuple(result_df.first()) == (5.0, 25.0, -5.0)


def test_one_hot(spark):
    rows = (
        spark.range(3)
        .select(*(one_hot(F.col("id").cast("int"), width) for width in (2, 0)))
        .collect()
    )
    assert list(map(tuple, rows)) == [([1, 0], []), ([0, 1], []), ([0, 0], [])]
