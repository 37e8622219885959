import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.frames import create_small_df
from fitmill.sources.versions import MergedTable, read_merged
from tests.helpers import get_physical_plan

SCHEMA = "key int, amount bigint"


def summed(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_buckets_and_read_avoids_shuffle(
    spark, output_dir
):
    table = MergedTable(
        spark, output_dir, StructType.fromDDL(SCHEMA), ["key"], summed, n_buckets=5
    )
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        read_merged(spark, output_dir)
    table.merge_batch(
        create_small_df(spark, [(key, 1) for key in range(50)] * 2, SCHEMA), 0
    )
    before_df = read_merged(spark, output_dir)
    for batch_id, rows in [(1, [(7, 5)]), (1, [(7, 5)]), (2, [])]:
        table.merge_batch(create_small_df(spark, rows, SCHEMA), batch_id)

    after_df = read_merged(spark, output_dir)
    assert sorted(before_df.collect()) == [(key, 2) for key in range(50)]
    assert sorted(after_df.collect()) == [
        (key, 7 if key == 7 else 2) for key in range(50)
    ]
    assert len(
        set(after_df.inputFiles()) - set(before_df.inputFiles())
    ) == 1 and "Exchange" not in get_physical_plan(after_df)
