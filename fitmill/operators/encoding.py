"""Index categorical columns, and assemble numeric and one-hot encoded features into a feature vector.

Indices match Spark's `StringIndexer`, but that estimator collects every vocabulary into a single process.
Here, a vocabulary is a DataFrame that is only collected once it is known to be small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from fitmill import filesystem
from fitmill.frames import create_small_df, unique_column_name, with_expensive_column
from fitmill.functions.vectors import category_index
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.ordering import with_rank
from fitmill.runtime import materialize

# Vocabularies up to this size are looked up in a literal, most frequent value first. Larger ones use a join.
MAX_INLINE_VALUES = 1024
VOCABULARY_SCHEMA = "column_name string, value string, n_rows bigint, value_index int"


def index_column_name(column: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{column}_index"


def as_nominal(index: Column, name: str, n_values: int) -> Column:
    """Tag `index` as nominal with values 0 to `n_values - 1`, so Spark's estimators skip a pass to infer the range."""
    return index.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}}
    )


@dataclass(frozen=True)
class Vocabulary:
    """The distinct values of string columns, indexed from 0 by descending frequency, with ties broken by code point.

    Attributes:
        table: One row per column and value, with schema `VOCABULARY_SCHEMA`.
        sizes: The cardinality of each column.
        inline: The values, in index order, of each column whose vocabulary is small enough to keep in memory.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    inline: Mapping[str, Sequence[str]]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary by counting the non-null values of all `columns` in one aggregation."""
        if not columns:
            return cls(create_small_df(df.sparkSession, [], VOCABULARY_SCHEMA), {}, {})
        values = df.unpivot([], list(columns), "column_name", "value").filter(
            F.col("value").isNotNull()
        )
        return cls._from_counts(
            values.groupBy("column_name", "value").agg(F.count("*").alias("n_rows")),
            columns,
        )

    @classmethod
    def _from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        head_rows = counts.take(MAX_INLINE_VALUES + 1)
        if len(head_rows) <= MAX_INLINE_VALUES:
            inline = _values_by_frequency(head_rows, columns)
            indexed_rows = [
                (*row, inline[row.column_name].index(row.value)) for row in head_rows
            ]
            table = create_small_df(
                counts.sparkSession, indexed_rows, VOCABULARY_SCHEMA
            ).coalesce(1)
            return cls(
                table,
                {column: len(values) for column, values in inline.items()},
                inline,
            )

        ranked_df = with_rank(counts, ["column_name"], [F.desc("n_rows"), "value"])
        table = materialize(
            ranked_df.withColumn("value_index", (F.col("rank") - 1).cast("int")).drop(
                "rank"
            )
        )
        sizes = dict.fromkeys(columns, 0) | dict(
            table.groupBy("column_name").count().collect()
        )
        inline_cols = [
            column for column in columns if sizes[column] <= MAX_INLINE_VALUES
        ]
        return cls(
            table,
            sizes,
            _values_by_frequency(
                table.filter(F.col("column_name").isin(inline_cols)).collect(),
                inline_cols,
            ),
        )

    def index(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `<column>_index` for each column. With n known values, unseen values and nulls map to index n."""
        index_exprs = {}
        for column in columns:
            index_col = index_column_name(column)
            if column in self.inline:
                index_exprs[index_col] = category_index(
                    self.inline[column], F.col(column)
                )
            else:
                join_key = unique_column_name(df, "value")
                lookup = KeyedTable.measure(
                    join_key, self.values(column).toDF(join_key, index_col)
                )
                df = lookup.join(df.withColumn(join_key, F.col(column)), "left").drop(
                    join_key
                )
                index_exprs[index_col] = F.coalesce(
                    index_col, F.lit(self.sizes[column])
                )
        return df.withColumns(index_exprs)

    def values(self, column: str) -> DataFrame:
        """Return the `value` to `value_index` mapping for one column."""
        return self.table.filter(F.col("column_name") == column).select(
            "value", "value_index"
        )

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet to a new directory."""
        self.table.write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "Vocabulary":
        """Load a saved vocabulary for the given columns."""
        return cls._from_counts(
            spark.read.schema(VOCABULARY_SCHEMA).parquet(path).drop("value_index"),
            columns,
        )


def _values_by_frequency(
    counts: Sequence[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    sorted_counts = sorted(counts, key=lambda row: (-row.n_rows, row.value))
    return {
        column: [row.value for row in sorted_counts if row.column_name == column]
        for column in columns
    }


class EncodingWidth(IntEnum):
    """The width of a categorical feature's one-hot block, relative to its vocabulary size."""

    DROP_LAST = -1
    ONE_EACH = 0
    SPARE_FOR_UNSEEN = 1


@dataclass(frozen=True)
class Encoding:
    """The layout of a feature vector: one slot per numeric feature and a one-hot block per categorical feature.

    Attributes:
        features: Numeric and categorical feature names, in slot order.
        categories: The encoding width of each categorical feature. All other features are numeric.
    """

    features: Sequence[str]
    categories: Mapping[str, EncodingWidth]
    vocabulary: Vocabulary

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Sequence[str],
        categories: Mapping[str, EncodingWidth],
    ) -> "Encoding":
        """Fit an encoding, sizing the one-hot blocks from the categorical values in `df`."""
        return cls(features, categories, Vocabulary.learn(df, list(categories)))

    @property
    def spark(self) -> SparkSession:
        """The vocabulary's Spark session."""
        return self.vocabulary.table.sparkSession

    @property
    def measures(self) -> list[str]:
        """The numeric features."""
        return [name for name in self.features if name not in self.categories]

    @property
    def offsets(self) -> dict[str, int]:
        """The first slot of each feature."""
        return dict(
            zip(
                self.features,
                accumulate(map(self.block_width, self.features), initial=0),
            )
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(map(self.block_width, self.features))

    def block_width(self, feature: str) -> int:
        """Return the number of vector slots a feature occupies."""
        return (
            max(self.vocabulary.sizes[feature] + self.categories[feature], 0)
            if feature in self.categories
            else 1
        )

    def index(self, df: DataFrame) -> DataFrame:
        """Add an index column for each categorical feature, as required by `slot` and `has_unseen`."""
        return self.vocabulary.index(df, list(self.categories))

    def slot(self, category: str) -> Column:
        """Return an indexed row's active one-hot slot for `category`, or null if its value has no slot."""
        index = F.col(index_column_name(category))
        return F.when(
            index < self.block_width(category), index + self.offsets[category]
        )

    def has_unseen(self) -> Column:
        """Return whether an indexed row has any out-of-vocabulary categorical value."""
        unseen = (
            F.col(index_column_name(name)) == self.vocabulary.sizes[name]
            for name in self.categories
        )
        return F.array_contains(F.array(F.lit(False), *unseen), True)

    def with_sparse_entries(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector as plain columns: `width`, and the `slots` and `slot_values` of non-zero entries."""
        slots, values = [], []
        for name, offset in self.offsets.items():
            slot = (
                self.slot(name)
                if name in self.categories
                else F.when(F.col(name) != 0, offset)
            )
            slots.append(F.coalesce(slot, F.lit(-1)))
            values.append(
                slot.isNotNull().cast("double")
                if name in self.categories
                else F.col(name)
            )
        return with_expensive_column(
            self.index(df), "slots", F.array_remove(F.array(*slots), -1)
        ).select(
            *df.columns,
            F.lit(self.width).alias("width"),
            "slots",
            F.array_remove(F.array(*values), 0.0).alias("slot_values"),
        )

    def with_vector(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Add the feature vector as a Spark ML vector column."""
        return self.assemble(self.index(df), name).select(*df.columns, name)

    def assemble(self, df: DataFrame, name: str) -> DataFrame:
        """Add the same column as `with_vector` to a DataFrame that is already indexed."""
        widths = {
            feature: width
            for feature in self.features
            if (width := self.block_width(feature))
        }
        blocks = {
            feature: f"_{feature}_block"
            for feature in widths
            if feature in self.categories
        }
        # Clamp values without a slot to the index just past the block, which the encoder maps to all zeros.
        positions = F.array(
            *(
                F.least(index_column_name(feature), F.lit(widths[feature]))
                for feature in blocks
            )
        )
        nominal_cols = [
            as_nominal(F.get("_positions", i), f"{block}_position", widths[feature] + 1)
            for i, (feature, block) in enumerate(blocks.items())
        ]
        indexed_df = with_expensive_column(df, "_positions", positions).select(
            *df.columns, *nominal_cols
        )
        encoder = OneHotEncoder(
            inputCols=[f"{block}_position" for block in blocks.values()],
            outputCols=list(blocks.values()),
        )
        assembler = VectorAssembler(
            inputCols=[blocks.get(feature, feature) for feature in widths],
            outputCol=name,
        )
        return assembler.transform(
            encoder.fit(indexed_df).transform(indexed_df)
        ).select(*df.columns, name)

    def slot_names(self) -> DataFrame:
        """Return each `slot` with its `column_name` and `feature` name (`<category>=<value>` for one-hot slots)."""
        numeric_slots = [(self.offsets[name], name, name) for name in self.measures]
        names = create_small_df(
            self.spark, numeric_slots, "slot int, column_name string, feature string"
        )
        for name in self.categories:
            values = self.vocabulary.values(name).withColumnRenamed(
                "value_index", index_column_name(name)
            )
            names = names.union(
                values.select(
                    self.slot(name), F.lit(name), F.concat(F.lit(f"{name}="), "value")
                )
            )
        return names.filter(F.col("slot").isNotNull())

    def save(self, path: str) -> None:
        """Write the layout and the vocabulary to a new directory."""
        self.vocabulary.save(f"{path}/vocabulary")
        layout = {
            "features": list(self.features),
            "categories": {name: width.name for name, width in self.categories.items()},
            "vocabulary_columns": list(self.vocabulary.sizes),
        }
        filesystem.write_json(self.spark, f"{path}/layout.json", layout)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load a saved encoding."""
        layout = filesystem.read_json(spark, f"{path}/layout.json")
        vocabulary = Vocabulary.load(
            spark, f"{path}/vocabulary", layout["vocabulary_columns"]
        )
        return cls(
            layout["features"],
            {name: EncodingWidth[kind] for name, kind in layout["categories"].items()},
            vocabulary,
        )
