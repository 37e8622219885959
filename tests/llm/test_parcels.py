import numpy as np
import pytest
from pyspark import TaskContext

from fitmill.functions.arrays import mix_hash64
from fitmill.llm.parcels import ShuffleRouter, unpack

N_RECORDS, N_BUCKETS, N_SENDERS = 16_000, 97, 24


@pytest.mark.parametrize("max_fan_out", [N_BUCKETS, 10, 5])
def test_shuffle_routes_records_to_buckets_with_bounded_fan_out(spark, max_fan_out):
    router = ShuffleRouter(
        {"number": np.int64},
        lambda records: mix_hash64(records["number"]),
        N_BUCKETS,
        max_fan_out,
    )

    def pack_batches(batches):
        for batch in batches:
            yield router.send(
                {"number": batch["id"].to_numpy()}, TaskContext.get().partitionId()
            )

    packed_df = spark.range(N_RECORDS, numPartitions=N_SENDERS).mapInArrow(
        pack_batches, router.schema
    )
    shuffled = router.deliver(packed_df).toArrow()
    numbers = unpack(shuffled, router.types)["number"]
    record_counts = [
        len(payload) // numbers.itemsize for payload in shuffled["number"].to_pylist()
    ]
    assert sorted(numbers) == list(range(N_RECORDS))
    assert np.array_equal(
        np.repeat(shuffled["bucket"].to_numpy(), record_counts),
        mix_hash64(numbers) % N_BUCKETS,
    )
    assert (
        packed_df.count() <= N_SENDERS * max_fan_out
        and np.bincount(shuffled["bucket"]).max() <= max_fan_out
    )
