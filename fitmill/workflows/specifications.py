"""Run a workflow from a JSON-style specification that defines its input, column roles and settings.

    {"workflow": "classify", "input": {"path": "/data/flats.csv", "format": "csv", "separator": ";"},
     "key": "flat_id", "label": "sold", "measures": ["area"], "categories": ["district"], "forest": {"num_trees": 40}}

`input` takes a `path`, a `format` (`csv` or `parquet`) and the fields of `layouts.Delimited`. Files without a
header also require `fields`, the full list of column names. Columns are read as strings unless `types` specifies their
Spark type; a key must have the same type in two inputs for them to be split identically. The remaining top-level
entries set the workflow's fields.
"""

from collections.abc import Mapping, Sequence
from dataclasses import MISSING, fields, is_dataclass
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitmill import filesystem
from fitmill.sources.dataset import PARQUET
from fitmill.sources.layouts import Delimited
from fitmill.sources.outputs import Outputs
from fitmill.workflows.recommendation import Recommend
from fitmill.workflows.tabular import Classify, CompareComponents, Regress, Segment

WORKFLOWS = {
    "classify": Classify,
    "regress": Regress,
    "compare_components": CompareComponents,
    "segment": Segment,
    "recommend": Recommend,
}


def run_specification(
    spark: SparkSession, specification: Mapping, output_dir: str | None = None
) -> DataFrame:
    """Run one specification, and store it as `specification.json` beside the workflow's outputs.

    An unknown name or column and an invalid setting raise a `ValueError` before anything is trained or written.
    """
    settings = dict(specification)
    workflow_name = settings.pop("workflow", None)
    input_spec = settings.pop("input", {})
    if workflow_name not in WORKFLOWS:
        raise ValueError(f"The workflow must be one of {', '.join(WORKFLOWS)}")
    workflow = _deserialize(WORKFLOWS[workflow_name], settings)
    outputs = Outputs(spark, output_dir)
    result_df = workflow.run(
        _read_input(spark, dict(input_spec), workflow.columns), outputs
    )
    filesystem.write_json(
        spark, outputs.path("specification.json"), dict(specification)
    )
    return result_df


def specified_job(
    spark: SparkSession, specification_file: str, output_dir: str | None = None
) -> DataFrame:
    """Run a workflow on your own table, given a JSON file that specifies its path, column roles and settings."""
    return run_specification(
        spark, filesystem.read_json(spark, specification_file), output_dir
    )


def _read_input(
    spark: SparkSession, options: dict, required_cols: Sequence[str]
) -> DataFrame:
    path = options.pop("path", None)
    format_name = options.pop("format", "csv")
    file_cols = options.pop("fields", None)
    if path is None or format_name not in ("csv", PARQUET):
        raise ValueError("The input needs a path, and csv or parquet as its format")
    if format_name == PARQUET:
        return spark.read.parquet(path)
    column_types = options.pop("types", {})
    file_format = _deserialize(Delimited, options)
    if not file_format.header and not file_cols:
        raise ValueError("Files without a header need the names of their fields")
    column_defs = (
        f"`{name}` {column_types.get(name, 'string')}"
        for name in file_cols or required_cols
    )
    return file_format.read(
        spark.read, path, StructType.fromDDL(", ".join(column_defs))
    )


def _deserialize(target_type: type, value: object):
    """Deserialize `value` into `target_type`, which may be a dataclass or sequence. Raise `ValueError` on mismatch."""
    if is_dataclass(target_type) and isinstance(value, Mapping):
        field_types = {field.name: field.type for field in fields(target_type)}
        required = {
            field.name
            for field in fields(target_type)
            if field.default is field.default_factory is MISSING
        }
        if invalid := (set(value) - set(field_types)) | (required - set(value)):
            raise ValueError(
                f"Unknown or missing settings for {target_type.__name__}: {', '.join(sorted(invalid))}"
            )
        return target_type(
            **{
                name: _deserialize(field_types[name], setting)
                for name, setting in value.items()
            }
        )
    if get_origin(target_type) is Sequence:
        if isinstance(value, list | tuple):
            return tuple(_deserialize(*get_args(target_type), item) for item in value)
    elif target_type is float and isinstance(value, int):
        return float(value)
    elif isinstance(
        value, Mapping if get_origin(target_type) is Mapping else target_type
    ):
        return value
    raise ValueError(
        f"{value!r} is not a {getattr(target_type, '__name__', target_type)}"
    )
