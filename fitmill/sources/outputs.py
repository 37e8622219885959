"""Output directory for a job's tables, reports and models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitmill.runtime import run_concurrently, new_scratch_path

logger = logging.getLogger(__name__)


class Outputs:
    """Named Parquet tables under one directory, which defaults to a new scratch path on the cluster's shared storage.

    Outputs are never overwritten: writing the same name twice raises an error.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self._spark = spark
        self.folder = (output_dir or new_scratch_path(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet and read it back, truncating its lineage."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        logger.info("Wrote %s", self.path(name))
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        written_dfs = run_concurrently(
            self._spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))
