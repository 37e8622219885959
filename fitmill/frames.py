"""General helpers for building, combining and collecting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `ValueError` instead of truncating if there are more than `limit`."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients or scores, that can be read without starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that identifies each row's source."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, with an optimization barrier for an expensive or large expression.

    Exploding a single-element array preserves the rows but stops Spark from inlining the expression into downstream
    filters. It also starts a new codegen method, which keeps methods under the JVM's size limit for JIT compilation.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
