from dataclasses import replace

import pytest
from pyspark.sql import Window, functions as F

from fitmill.operators import lookups
from fitmill.operators.encoding import Vocabulary
from fitmill.operators.groups import with_group_aggregates
from fitmill.operators.lookups import KeyedTable, find_skewed_keys
from tests.helpers import frame, get_physical_plan


@pytest.fixture
def salted(monkeypatch, configure, as_on_a_cluster):
    """Disable AQE and broadcast joins so that only salting can mitigate key skew."""
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 0."""
    return spark.range(0, 3000, 1, 32).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def max_partition_fraction(df) -> float:
    return (
        frame(df.select(F.spark_partition_id().alias("task")))
        .task.value_counts(normalize=True)
        .max()
    )


def test_salted_join_distributes_duplicates_and_preserves_all_rows(
    spark, salted, skewed
):
    lookup = KeyedTable.measure(
        "key", spark.range(2900).selectExpr("id AS key", "2 * id AS twice")
    )
    joined_df = lookup.attach(skewed.drop("id"), "twice", how="left")
    actual = frame(joined_df)
    assert len(actual) == 3000 and actual.twice.equals(
        (2.0 * actual.key).filter(actual.key < 2900)
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("hot, index", [("1", 0), ("unseen", 2000), (None, 2000)])
def test_large_vocabulary_avoids_skew_for_known_and_unseen_values(
    salted, skewed, hot, index
):
    df = skewed.select(
        "id",
        F.when(F.col("key") == 0, hot)
        .otherwise(F.col("key").cast("string"))
        .alias("kind"),
    )
    indexed_df = Vocabulary.learn(df.filter("id % 3 != 0"), ["kind"]).index(
        df, ["kind"]
    )
    actual = frame(indexed_df)
    assert indexed_df.columns == ["id", "kind", "kind_index"] and len(actual) == 3000
    assert actual.kind_index[actual.id % 3 == 0].eq(index).all()
    assert max_partition_fraction(indexed_df) < 0.25


def test_rows_per_salt_increases_to_respect_max_salts(salted, skewed, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_SALTS", 30)
    assert find_skewed_keys(
        skewed.withColumn("key", F.col("key") % 75), "key"
    ).collect() == [(0, 10)]


def test_broadcasts_only_tables_known_to_be_small(spark, as_on_a_cluster):
    lookup = KeyedTable.measure(
        "id", spark.range(5).selectExpr("id", "repeat('x', 784) AS value")
    )
    assert (lookup.size, lookup.width) == (5, 100)
    assert "SortMergeJoin" not in get_physical_plan(
        lookup.attach(spark.range(9), "value")
    )
    assert "SortMergeJoin" in get_physical_plan(
        replace(lookup, size=10**5).attach(spark.range(9), "value")
    )


def test_group_aggregates_match_window_without_partition_skew(salted, skewed):
    actual = with_group_aggregates(
        skewed, ["key"], ["id"], last=(F.max, "id"), size=(F.sum, F.lit(1))
    )
    window = Window.partitionBy("key")
    expected = skewed.select("*", F.max("id").over(window), F.count("*").over(window))
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert max_partition_fraction(actual) < 0.25
