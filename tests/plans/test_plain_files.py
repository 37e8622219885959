"""Run end-to-end jobs on source files that have no record number column."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fitmill.plans import autos
from fitmill.runtime import get_shared_dir
from fitmill.sources import catalog


def test_preview_writes_no_scratch_files(spark, tables, tmp_path):
    catalog.AUTOS.export(catalog.AUTOS.read(spark, tables), str(tmp_path), "csv")
    paths_before = set(Path(get_shared_dir(spark)).rglob("*"))
    assert [
        row.line_no for row in autos.autos_preview(spark, str(tmp_path)).collect()
    ] == [1, 2, 3, 4, 5]
    assert set(Path(get_shared_dir(spark)).rglob("*")) <= paths_before


def test_single_passenger_file_is_split_into_multiple_partitions(
    spark, sample_dir, tmp_path, configure
):
    source_df = catalog.PASSENGERS.read(spark, str(sample_dir))
    catalog.PASSENGERS.export(source_df.coalesce(1), str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "10000")
    loaded_df = catalog.PASSENGERS.read(spark, str(tmp_path))
    assert (
        len(loaded_df.inputFiles())
        == 1
        < loaded_df.select(F.spark_partition_id()).distinct().count()
    )
    assert loaded_df.count() == source_df.count()


def test_line_numbering_fails_if_input_splits_change(spark, tmp_path, configure):
    (tmp_path / "wine_lines.csv").write_text("line\n" * 500)
    lines_df = catalog.WINE_LINES.read(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", "300")
    with pytest.raises(Exception, match="changed while"):
        lines_df.collect()
