import numpy as np
import pytest
from pyspark.sql import Window, functions as F

from fitmill.operators.ordering import (
    top_per_group,
    top_rows,
    with_rank,
    with_row_number,
    with_running_totals,
)
from tests.helpers import (
    assert_same_rows,
    frame,
    lose_executor_state,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Half of the rows have key 5 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 5).when(F.col("id") % 4 == 1, F.col("id") % 37)
    amount = F.when(F.col("id") % 11 != 0, F.col("id") % 7 - 3)
    return spark.range(0, 4000, 1, 8).select(
        "id", key.alias("key"), amount.alias("amount")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_sum(skewed, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected = skewed.withColumn(
        "so_far", F.coalesce(F.sum("amount").over(window), F.lit(0))
    )
    actual = with_running_totals(
        skewed, keys, [F.desc("id")], {"so_far": F.col("amount")}
    )
    assert_same_rows(actual.collect(), expected.collect())
    assert "Exchange" not in get_physical_plan(actual)


def test_duplicate_rows_get_consecutive_ranks(skewed):
    df = skewed.drop("id")
    expected = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("amount"))
    )
    assert_same_rows(with_rank(df, ["key"], ["amount"]).collect(), expected.collect())


def test_row_numbers_follow_sort_order_without_skew_from_duplicates(skewed):
    numbered = frame(
        with_row_number(skewed.select("key"), ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert numbered.row_no.tolist() == list(range(1, 4001))
    assert (np.diff(numbered.key.fillna(-1)) >= 0).all()
    assert numbered.task.value_counts().max() <= 1200


def test_row_numbers_are_stable_after_executor_loss(spark, skewed):
    numbered_df = with_row_number(skewed, ["key"])
    before = numbered_df.collect()
    lose_executor_state(spark)
    assert numbered_df.collect() == before


def test_handles_empty_input(skewed):
    empty_df = skewed.filter(F.col("id") < 0)
    assert (
        with_row_number(empty_df, ["id"]).count()
        == with_rank(empty_df, ["key"], ["id"]).count()
        == 0
    )


@pytest.mark.parametrize("k", [1, 3, 1500])
def test_top_per_group_never_shuffles_whole_group_to_one_partition(skewed, k):
    expected = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    top_df = top_per_group(skewed, ["key"], ["id"], k)
    assert_same_rows(top_df.collect(), expected.filter(F.col("rank") <= k).collect())
    assert f"{k}, Partial" in get_physical_plan(
        top_df
    ) or "Exchange" not in get_physical_plan(top_df)


def test_top_rows_avoids_global_sort(skewed):
    top_df = top_rows(skewed, [F.desc("id")], 3).select("rank", "id")
    assert top_df.collect() == [(1, 3999), (2, 3998), (3, 3997)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
