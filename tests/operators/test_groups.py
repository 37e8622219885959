from pyspark.sql import functions as F

from fitmill.operators import groups


def test_small_groups_are_colocated_and_large_group_stays_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    input_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 5 = 0, -1, nullif(id % 500, 1)) AS key"
    )
    result_df = groups.transform_groups(
        input_df, "key", lambda df: df.withColumn("task", F.spark_partition_id())
    )
    rows, partitions_by_key = result_df.collect(), {}
    for row in rows:
        partitions_by_key.setdefault(row.key, set()).add(row.task)
    assert sorted(row.id for row in rows) == list(range(3000))
    assert len(partitions_by_key.pop(-1)) == 6
    assert None in partitions_by_key and all(
        len(partitions) == 1 for partitions in partitions_by_key.values()
    )
    assert len(set.union(*partitions_by_key.values())) >= 30
