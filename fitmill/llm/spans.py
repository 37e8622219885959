"""Remove byte spans from texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fitmill.functions.arrays import lengths_to_offsets
from fitmill.llm.columns import group_values_by_row, to_struct_array, make_text_udf
from fitmill.llm.kernels.arrays import merge_spans
from fitmill.llm.kernels.texts import Texts

SPAN_REMOVAL_FIELDS = "kept binary, spans array<struct<start: bigint, end: bigint>>"


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove spans from `text`, returning a struct of the remaining bytes (`kept`) and the merged removed `spans`.

    Spans are structs of byte offsets with a `start` and an exclusive `end`. They may overlap; null means no spans.
    """
    return make_text_udf(_remove_spans_batch, SPAN_REMOVAL_FIELDS)(text, spans)


def unpack_spans(
    spans: pa.ListArray, start_field: str, end_field: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column of spans into arrays of row indices and the two named fields."""
    flat = spans.flatten()
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(spans)), counts),
        flat.field(start_field).to_numpy(),
        flat.field(end_field).to_numpy(),
    )


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    row_stride = ends.max(initial=0) + 1
    starts, ends = merge_spans(rows * row_stride + starts, rows * row_stride + ends)
    return starts // row_stride, starts % row_stride, ends % row_stride


def _remove_spans_batch(column: pa.Array, spans: pa.ListArray) -> dict:
    texts = Texts.of(column)
    rows, starts, ends = merge_spans_by_row(*unpack_spans(spans, "start", "end"))
    boundaries = (np.column_stack([starts, ends]) + texts.offsets[rows, None]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(rows, np.arange(len(column) + 1))
    ]
    return {
        "kept": Texts(
            texts.data[keep_mask], texts.offsets - cumulative_removed
        ).to_arrow(),
        "spans": group_values_by_row(
            len(column), rows, to_struct_array(start=starts, end=ends)
        ),
    }
