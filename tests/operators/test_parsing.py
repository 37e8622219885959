"""Tests for line parsing. The malformed lines are synthetic."""

from fitmill.frames import create_small_df
from fitmill.operators.parsing import (
    parse_dense_lines,
    parse_sparse_lines,
    split_fields,
)


def make_lines_df(spark, lines):
    return create_small_df(
        spark, ([line] for line in lines), "line string"
    ).repartition(2)


def test_dense_line_gets_first_matching_status(spark):
    expected = {
        None: ("blank", None, None),
        "  ": ("blank", None, None),
        "x,y": ("field_count", None, None),
        "1,2,3,": ("field_count", None, None),
        "9,2,": ("bad_number", None, None),
        "9,2,1e999": ("bad_number", None, None),
        "1.5,2,3": ("bad_label", None, None),
        " 2.0 , .5,-3e1 ": ("ok", 2, [0.5, -30.0]),
    }
    parsed_df = parse_dense_lines(
        make_lines_df(spark, expected), n_features=2, classes=[1, 2]
    )
    assert {row.line: row[1:] for row in parsed_df.collect()} == expected


def test_sparse_lines_are_densified_and_invalid_lines_dropped(spark):
    valid = {
        "1": (1, {}),
        " 2  1:.5 011:-3 ": (2, {1: 0.5, 11: -3}),
        "1 2:0 12:1e1": (1, {12: 10}),
    }
    invalid = [
        None,
        "",
        "# 1",
        "9 1:1",
        "1 0:1",
        "1 13:1",
        "1 2:1 2:1",
        "1 11:1 1:1",
        "1 2:",
        "1 2:1e999",
        "1 1:12:1",
    ]
    parsed_df = parse_sparse_lines(
        make_lines_df(spark, [*valid, *invalid]), n_features=12, classes=[1, 2]
    )
    assert {row.line: row[1:] for row in parsed_df.collect()} == {
        line: (label, [values.get(index, 0) for index in range(1, 13)])
        for line, (label, values) in valid.items()
    }


def test_separator_is_literal_not_regex(spark):
    assert sorted(
        split_fields(make_lines_df(spark, ["a| b||", None]), "|").collect()
    ) == [*enumerate(["a", " b", "", ""])]
