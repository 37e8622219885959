"""Validate raw text records, cast them to typed rows, and count the records that are dropped."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.functions.fields import MISSING_MARKER, are_finite_numbers, is_present


@dataclass(frozen=True)
class RequiredFields:
    """Fields required by a model: `numbers` must be finite, and `texts` must not be null or marked missing."""

    numbers: Sequence[str] = ()
    texts: Sequence[str] = ()

    def is_met(self) -> Column:
        """Return a predicate that is true when all required fields are valid. Other fields are ignored."""
        checks = [is_present(F.col(name)) for name in self.texts]
        if self.numbers:
            checks.append(are_finite_numbers(*map(F.col, self.numbers)))
        return reduce(operator.and_, checks, F.lit(True))

    def complete_rows(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the complete records with `numbers` (as doubles), `texts` and `keep`, in input column order."""
        return self._typed(raw_df.filter(self.is_met()), keep)

    def checked_rows(self, raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Like `complete_rows`, but keep all records and flag the usable ones with `is_complete`."""
        return self._typed(
            raw_df.withColumn("is_complete", self.is_met()), [*keep, "is_complete"]
        )

    def _typed(self, raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        selected_cols = {*self.numbers, *self.texts, *keep}
        # The default never applies to complete records. It makes the columns non-nullable, avoiding later null checks.
        numeric_casts = {
            name: F.coalesce(F.col(name).try_cast("double"), F.lit(0.0))
            for name in self.numbers
        }
        return raw_df.select(
            [name for name in raw_df.columns if name in selected_cols]
        ).withColumns(numeric_casts)

    def row_counts(self, raw_df: DataFrame) -> DataFrame:
        """Count the raw, complete and dropped records; see the module-level `row_counts`."""
        return row_counts(raw_df, self.is_met())


def row_counts(df: DataFrame, is_complete: Column) -> DataFrame:
    """Return a single row with `n_raw`, `n_complete` and `n_dropped`."""
    counts = df.agg(
        F.count("*").alias("n_raw"), F.count_if(is_complete).alias("n_complete")
    )
    return counts.withColumn("n_dropped", F.col("n_raw") - F.col("n_complete"))


def strip_leading_spaces(raw_df: DataFrame) -> DataFrame:
    """Trim the leading spaces that some sources add after each delimiter. Tabs and trailing spaces are preserved."""
    return raw_df.withColumns(
        {name: F.ltrim(name) for name, dtype in raw_df.dtypes if dtype == "string"}
    )


def profile_field_quality(
    raw_df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Count the null, marked-missing, malformed and valid values of each column in a single pass."""
    profiles = []
    for name in [*numeric_cols, *text_cols]:
        value = F.col(name)
        n_marker = F.count_if(value == MISSING_MARKER)
        n_present = F.count(value) - n_marker
        n_valid = (
            F.count_if(are_finite_numbers(value)) if name in numeric_cols else n_present
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.count("*") - F.count(value)).alias("n_null"),
                n_marker.alias("n_marker"),
                (n_present - n_valid).alias("n_malformed"),
                n_valid.alias("n_valid"),
            )
        )
    return raw_df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
