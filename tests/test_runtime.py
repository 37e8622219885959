from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from fitmill import runtime
from fitmill.runtime import (
    cached,
    run_concurrently,
    configured,
    new_scratch_path,
    get_shared_dir,
    store,
    temporary_checkpoint,
)
from tests.helpers import shuffled_columns


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_store_bucketed_limits_bucket_size_and_leaves_catalog_unchanged(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_PART", 16)
    tables_before = spark.catalog.listTables()
    bucketed_df = runtime.store_bucketed(spark.range(320, numPartitions=2), 320)
    assert spark.catalog.listTables() == tables_before
    assert sorted(row.id for row in bucketed_df.collect()) == list(range(320))
    assert all(get_shared_dir(spark) in path for path in bucketed_df.inputFiles())
    bucket_sizes_df = bucketed_df.groupBy("part").count()
    assert (
        not shuffled_columns(bucket_sizes_df)
        and bucket_sizes_df.rdd.getNumPartitions() == 20
    )
    assert {size for _, size in bucket_sizes_df.collect()} == {16}


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(KeyError), cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "pricing")
    results = run_concurrently(
        spark, lambda n: (spark.range(n).count(), sc.getLocalProperty("team")), range(9)
    )
    sc.setLocalProperty("team", None)
    assert results == [(n, "pricing") for n in range(9)]


def test_overlapping_config_overrides_restore_original_on_last_exit(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value, (first_override, second_override) = spark.conf.get(config_key), (
        configured(spark, {config_key: "3"}) for _ in range(2)
    )
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key) == original_value


def test_store_function_is_picklable(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert cloudpickle.loads(cloudpickle.dumps(store)).__name__ == "store"


def test_temporary_checkpoint_is_removed_on_exit(spark):
    shared_dir = Path(get_shared_dir(spark))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    with temporary_checkpoint(spark.range(10).repartition(2)) as df:
        assert df.count() == 10 and set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert not set(shared_dir.glob("*/rdd-*")) - checkpoints_before
