"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitmill.frames import unique_column_name
from fitmill.llm.kernels.texts import iter_row_slices

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SLICE_BYTES = 2**19
BATCH_BYTES = 2**23
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def byte_count(text: Column | str) -> Column:
    """Return the length of `text` in UTF-8 bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def total_bytes(df: DataFrame, text_col: str) -> int:
    """Return the total size of a text column in bytes."""
    return df.agg(F.sum(byte_count(text_col))).first()[0] or 0


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    The JVM and Python each hold several off-heap copies of a batch, so Spark's default overloads small executors.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)


def make_text_udf(
    func: Callable[..., dict], schema_ddl: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that returns a struct matching `schema_ddl`.

    `func` takes Arrow arrays, text column first, and returns a dict of arrays keyed by field name. It is called on
    slices of about `max_bytes` of text to bound memory usage.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_row_slices(columns[0], max_bytes):
            values = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values[field.name]).cast(field.type) for field in arrow_type
            ]
            results.append(pa.StructArray.from_arrays(arrays, type=arrow_type))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same names."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def group_values_by_row(
    n_rows: int, row_ids: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Group `values` into one list per row. `row_ids` gives each value's row index and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
