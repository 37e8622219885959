import pytest

from fitmill.frames import create_small_df
from fitmill.streaming.sinks import BatchLog

SCHEMA = "key int, amount bigint"


def test_batch_log_ignores_uncommitted_writes_and_replays(spark, output_dir):
    log = BatchLog(spark, output_dir, SCHEMA)
    assert log.read().collect() == log.read_latest().collect() == []
    log.append(0, create_small_df(spark, [(1, 1)], SCHEMA))
    log.append(0, create_small_df(spark, [(1, 100)], SCHEMA))
    create_small_df(spark, [(1, 1000)], SCHEMA).write.parquet(
        f"{output_dir}/0000000001-unfinished"
    )
    assert log.read().collect() == log.read_latest().collect() == [(1, 1)]
    with pytest.raises(FileNotFoundError):
        log.read([0, 1])
    log.append(1, create_small_df(spark, [(2, 2)], SCHEMA))
    assert sorted(log.read().collect()) == [
        (1, 1),
        (2, 2),
    ] and log.read_latest().collect() == [(2, 2)]


def test_compaction_reduces_file_count_without_losing_or_duplicating_rows(
    spark, output_dir
):
    log = BatchLog(spark, output_dir, SCHEMA)
    create_small_df(spark, [(0, 1000)], SCHEMA).write.parquet(
        f"{output_dir}/segments/0000000002-unfinished"
    )
    for batch_id in [*range(7), 2]:
        log.append(batch_id, create_small_df(spark, [(batch_id, 1)], SCHEMA))
        log.compact(min_batches=3)
    compacted_df = BatchLog(spark, output_dir, SCHEMA).read()
    assert (
        sorted(compacted_df.collect()) == [(batch_id, 1) for batch_id in range(7)]
        and len(compacted_df.inputFiles()) == 3
    )
    assert log.read([1]).collect() == [(1, 1)] and log.read_latest().collect() == [
        (6, 1)
    ]
