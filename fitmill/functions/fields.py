"""Strict parsers for raw text fields that never fail a job on malformed input.

Spark's casts are too permissive for dirty data: they accept `NaN`, `Infinity`, `1e999`, `4d` and `0x1p3` as
numbers. Each parser therefore validates the format before casting.
"""

import math

from pyspark.sql import Column, functions as F

MISSING_MARKER = "?"

# Possessive quantifiers keep matching linear on very long fields.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_SHORT_DECIMAL_PATTERN = r"[0-9]{1,30}+\.?+[0-9]{0,30}+"
_INTEGER_PATTERN = r"[+-]?+[0-9]++"

_SECONDS_PER_DAY = 86_400
_LAST_SECOND_OF_9999 = 253_402_300_799


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` to match the whole string, allowing leading and trailing spaces."""
    return rf"\A *+{pattern} *+\z"


def comma_separated_pattern(pattern: str, count: int) -> str:
    """Build a regex for `count` comma-separated matches of `pattern`, allowing spaces around the commas."""
    return f"{pattern}(?: *+, *+{pattern}){{{count - 1}}}+" if count > 1 else pattern


def all_finite(numbers: Column) -> Column:
    """Check that no element in an array of parsed numbers overflowed to infinity."""
    return ~F.arrays_overlap(numbers, F.lit([math.inf, -math.inf]))


def are_finite_numbers(*texts: Column) -> Column:
    """Check that every value is a decimal that fits a double, allowing a sign, exponent and surrounding spaces.

    A single regex match covers all columns, which is faster than one per column and keeps the generated code small
    enough to JIT-compile. Short decimals cannot overflow, so nearly all rows take a fast path that skips the cast.
    """
    joined = (
        F.array_join(F.array(*texts), ",", MISSING_MARKER)
        if len(texts) > 1
        else texts[0]
    )
    short_regex, general_regex = (
        full_match_pattern(comma_separated_pattern(pattern, len(texts)))
        for pattern in (_SHORT_DECIMAL_PATTERN, NUMBER_PATTERN)
    )
    return joined.rlike(short_regex) | (
        joined.rlike(general_regex)
        & all_finite(F.array(*texts).try_cast("array<double>"))
    )


def finite_number(text: Column) -> Column:
    """Parse `text` as a double, returning null if it is not a finite number."""
    return F.when(are_finite_numbers(text), text.try_cast("double"))


def int32(text: Column) -> Column:
    """Parse `text` as a 32-bit integer, returning null if it is fractional, out of range or malformed."""
    return F.when(
        text.rlike(full_match_pattern(_INTEGER_PATTERN)), text.try_cast("int")
    )


def is_present(text: Column) -> Column:
    """Check that `text` is neither null nor equal to the missing-value marker."""
    return text.isNotNull() & (text != MISSING_MARKER)


def marker_to_null(text: Column) -> Column:
    """Replace the missing-value marker with null."""
    return F.nullif(text, F.lit(MISSING_MARKER))


def utc_month(epoch_seconds: Column) -> Column:
    """Return the first day of the UTC month, regardless of session time zone, or null outside years 1970 to 9999."""
    day = F.date_from_unix_date(
        F.floor(epoch_seconds / _SECONDS_PER_DAY).try_cast("int")
    )
    return F.when(epoch_seconds.between(0, _LAST_SECOND_OF_9999), F.trunc(day, "month"))
