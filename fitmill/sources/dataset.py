"""A named input dataset with a declared schema, stored in a data directory as Parquet or text files."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fitmill import filesystem
from fitmill.frames import create_small_df
from fitmill.sources.layouts import LINE_BREAKS, FileFormat, Reader

PARQUET = "parquet"
NUMBERED, MULTILINE = "numbered.", "multiline."
MAX_BYTES_PER_BATCH = 256 * 2**30
_MIN_SPLITS = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class Dataset:
    """An input dataset stored in one of three formats, each as a single file or a directory of files.

    - `<name>.parquet`: a table with the declared columns.
    - `<name>.numbered.<extension>`: text records prefixed with their row number.
    - `<name>.<extension>`: plain text records, which are assigned 1-based row numbers on read.

    Files are splittable, unless `multiline.` before the extension indicates line breaks inside quoted fields.

    Attributes:
        columns: The type of each column, in file order. Fields that need validation are declared as strings.
        layouts: The supported text file formats, keyed by the path suffix after `<name>.`.
        number_column: The column that holds each record's row number in the source, if any.
    """

    name: str
    columns: Mapping[str, str]
    layouts: Mapping[str, FileFormat]
    number_column: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared columns as a Spark schema."""
        return StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all records from the first format found in `data_dir`."""
        suffix = self._find_form(spark, data_dir)
        if self._lacks_numbers(suffix):
            return self._read_and_number(spark, self.path(data_dir, suffix), suffix)
        return self._load(spark.read, self.path(data_dir, suffix), suffix)

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a stream that picks up new files as they arrive in its directory."""
        suffix = self._find_form(spark, data_dir)
        if self._lacks_numbers(suffix):
            raise ValueError(
                f"A stream of {self.name} must carry {self.number_column}: use Parquet or numbered files"
            )
        path = self.path(data_dir, suffix)
        if filesystem.is_file(spark, path):
            # Spark can only stream a single file if its path is a glob pattern.
            path = self.path(data_dir, "{" + suffix + "}")
        return self._load(
            spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH),
            path,
            suffix,
        )

    def export(self, df: DataFrame, data_dir: str, suffix: str | None = None) -> None:
        """Write `df` to `data_dir` as text files, defaulting to the first format, or the multiline one if needed."""
        suffix = suffix or self._form_for(df)
        self.layouts[suffix].write(
            df.select(self._schema_of(suffix).names), self.path(data_dir, suffix)
        )

    def describe(self, spark: SparkSession, data_dir: str) -> dict:
        """Return a spec's input config (path, types and format) for Parquet or delimited files with a header."""
        suffix = self._find_form(spark, data_dir)
        format_options = (
            {"format": PARQUET}
            if suffix == PARQUET
            else {"format": "csv", **asdict(self.layouts[suffix])}
        )
        types = {
            name: dtype for name, dtype in self.columns.items() if dtype != "string"
        }
        return {"path": self.path(data_dir, suffix), "types": types, **format_options}

    def path(self, data_dir: str, suffix: str = PARQUET) -> str:
        """Return the dataset's path for the given format suffix."""
        return f"{data_dir}/{self.name}.{suffix}"

    def _form_for(self, df: DataFrame) -> str:
        multiline_suffix = next(
            (suffix for suffix in self.layouts if MULTILINE in suffix), None
        )
        combined_text = F.concat_ws(
            "", *(name for name, dtype in self.columns.items() if dtype == "string")
        )
        if (
            multiline_suffix
            and df.agg(F.bool_or(combined_text.rlike(f"[{LINE_BREAKS}]"))).first()[0]
        ):
            return multiline_suffix
        return next(iter(self.layouts))

    def _find_form(self, spark: SparkSession, data_dir: str) -> str:
        suffixes = [PARQUET, *self.layouts]
        for suffix in suffixes:
            if filesystem.exists(spark, self.path(data_dir, suffix)):
                return suffix
        raise FileNotFoundError(
            f"{data_dir} holds none of: {', '.join(f'{self.name}.{suffix}' for suffix in suffixes)}"
        )

    def _lacks_numbers(self, suffix: str) -> bool:
        return (
            self.number_column is not None
            and suffix != PARQUET
            and not suffix.startswith(NUMBERED)
        )

    def _schema_of(self, suffix: str) -> StructType:
        missing_col = self.number_column if self._lacks_numbers(suffix) else None
        return StructType([field for field in self.schema if field.name != missing_col])

    def _load(self, reader: Reader, path: str, suffix: str) -> DataFrame:
        if suffix == PARQUET:
            return reader.schema(self.schema).parquet(path)
        return self.layouts[suffix].read(reader, path, self.schema)

    def _read_and_number(
        self, spark: SparkSession, path: str, suffix: str
    ) -> DataFrame:
        """Read records and assign row numbers by file name and position in the file, without materializing them.

        A first pass counts the records in each file split without parsing any fields. Later passes add a per-split
        offset to each record's monotonically increasing ID, so they must get the same splits.
        """
        # By default, split sizes depend on the number of available cores, which changes when an executor is lost.
        if spark.conf.get(_MIN_SPLITS, None) is None:
            spark.conf.set(_MIN_SPLITS, spark.sparkContext.defaultParallelism)
        split_col = F.expr(
            "struct(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS _split"
        )
        row_id_col = F.monotonically_increasing_id().alias("_arrival")
        records = self.layouts[suffix].read(
            spark.read, path, self._schema_of(suffix), split_col, row_id_col
        )

        offsets, next_row_number = [], 1
        for split, min_id, max_id in sorted(
            records.groupBy("_split")
            .agg(F.min("_arrival"), F.max("_arrival"))
            .collect()
        ):
            offsets.append((split.asDict(), min_id, max_id, next_row_number - min_id))
            next_row_number += max_id - min_id + 1
        schema = f"{records.select('_split').schema.toDDL()}, _first bigint, _last bigint, _shift bigint"
        # Safe to broadcast: the offset table has one row per split, like Spark's own split list.
        joined_df = records.join(
            F.broadcast(create_small_df(spark, offsets, schema)), "_split", "left"
        )
        row_number = F.when(
            F.col("_arrival").between(F.col("_first"), F.col("_last")),
            F.col("_arrival") + F.col("_shift"),
        )
        input_changed_error = F.raise_error(
            f"The files or the splits of {path} changed while it was being read"
        )
        return joined_df.withColumn(
            self.number_column, row_number.otherwise(input_changed_error)
        ).select(*self.columns)
