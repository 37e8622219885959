"""Vector arithmetic on columns and fitted model parameters."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, functions as F


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def category_index(categories: Sequence[str], text: Column) -> Column:
    """Return the zero-based index of `text` in a short list of distinct categories, or `len(categories)` if absent."""
    index_map = F.from_json(
        F.lit(json.dumps({value: i for i, value in enumerate(categories)})),
        "map<string,int>",
    )
    return F.coalesce(index_map[text], F.lit(len(categories)))


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> Column:
    """Return the dot product of `columns` and `weights`, plus `offset`."""
    terms = (
        f"{_quote_identifier(name)} * {_double_literal(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    )
    return F.expr(" + ".join([_double_literal(offset), *terms]))


def squared_distance(columns: Sequence[str], point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance between `columns` and `point`."""
    diffs = (
        f"({_quote_identifier(name)} - {_double_literal(value)})"
        for name, value in zip(columns, point, strict=True)
    )
    return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def dot(left: str, right: str, size: int, start: int = 0) -> Column:
    """Return the dot product of `size` elements of two array columns, unrolled because `zip_with` lacks codegen."""
    terms = (
        f"get({_quote_identifier(left)}, {i}) * get({_quote_identifier(right)}, {i})"
        for i in range(start, start + size)
    )
    return F.expr(" + ".join(terms))


def one_hot(index: Column, size: int) -> Column:
    """One-hot encode a zero-based `index` as an array of length `size`, or all zeros if `index >= size`."""
    zero = F.lit(0.0)
    encoded = F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, size - 1 - index),
    )
    return F.when(index < size, encoded).otherwise(F.array_repeat(zero, size))
