from datetime import date

import pytest
from pyspark.sql import functions as F

from fitmill.frames import create_small_df
from fitmill.functions.fields import (
    finite_number,
    int32,
    is_present,
    marker_to_null,
    utc_month,
)
from tests.awkward_rows import INVALID_NUMBERS, EDGE_CASE_THREES, EDGE_CASE_TIMESTAMPS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, configure, request):
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate(column_fn, values, data_type="string"):
        df = create_small_df(
            spark, enumerate(values), f"place int, value {data_type}"
        ).repartition(2)
        return [
            result
            for _, result in sorted(
                df.select("place", column_fn(F.col("value"))).collect()
            )
        ]

    return evaluate


def test_finite_number(apply):
    assert apply(finite_number, EDGE_CASE_THREES) == [3.0] * len(EDGE_CASE_THREES)
    assert apply(finite_number, ["-.28", "1e308", "1e-999"]) == [-0.28, 1e308, 0.0]
    assert set(
        apply(
            finite_number,
            [*INVALID_NUMBERS, None, "-Infinity", "9" * 400, "1" * 100_000 + "x"],
        )
    ) == {None}


def test_int32(apply):
    assert apply(int32, [" 7 ", "+7", "007", "-2147483648", "2147483647"]) == [
        7,
        7,
        7,
        -(2**31),
        2**31 - 1,
    ]
    assert set(
        apply(int32, [*INVALID_NUMBERS, None, "12.5", "3.", "3e0", "2147483648"])
    ) == {None}


def test_missing_value_marker_requires_exact_match(apply):
    values = ["?", None, "? ", "Other?", ""]
    assert apply(is_present, values) == [False, False, True, True, True]
    assert apply(marker_to_null, values) == [None, None, "? ", "Other?", ""]


def test_utc_month_ignores_session_time_zone(apply, configure):
    configure("spark.sql.session.timeZone", "Pacific/Honolulu")
    assert apply(utc_month, EDGE_CASE_TIMESTAMPS, "bigint") == [
        None,
        None,
        date(1970, 1, 1),
        date(9999, 12, 1),
        None,
        None,
    ]
    assert apply(utc_month, [1_709_251_199, 1_709_251_200], "bigint") == [
        date(2024, 2, 1),
        date(2024, 3, 1),
    ]
