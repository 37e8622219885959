"""Check that jobs avoid redundant scans and shuffles."""

import re

import pytest

from fitmill.operators import ordering
from fitmill.operators.clustering import sweep_kmeans
from fitmill.plans import autos, plays, ratings, rides
from fitmill.runtime import materialize
from fitmill.sources.dataset import Dataset
from tests.helpers import get_physical_plan, shuffled_columns


def with_scan_counter(df):
    """Return an instrumented copy of the DataFrame and a function that reports how many times it was scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def record_plans(monkeypatch, module) -> list[str]:
    """Patch the module's `materialize` to record each physical plan in the returned list."""
    plans = []

    def record_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", record_and_materialize)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        ratings.ratings_load_validated,
        autos.autos_clean_table,
        autos.auto_price_tuning,
        rides.ride_count_raw_vs_components,
    ],
)
def test_source_is_scanned_once(spark, tables, monkeypatch, job):
    scan_counters, original_read = [], Dataset.read

    def read_with_scan_counter(*args):
        df, get_scan_count = with_scan_counter(original_read(*args))
        scan_counters.append(get_scan_count)
        return df

    monkeypatch.setattr(Dataset, "read", read_with_scan_counter)
    job(spark, tables).collect()
    assert [get_scan_count() for get_scan_count in scan_counters] == [1]


def test_kmeans_sweep_scans_input_once(spark):
    df, get_scan_count = with_scan_counter(
        spark.range(500).selectExpr("id % 7 AS a", "id % 11 AS b")
    )
    assert (
        len(sweep_kmeans(df, ["a", "b"], [2, 3, 4], seed=1)) == 3
        and get_scan_count() == 1
    )


def test_listening_history_sorts_once_without_name_columns(spark, tables, monkeypatch):
    plans = record_plans(monkeypatch, ordering)
    assert not re.search(
        r"\bExchange", get_physical_plan(plays.listening_history(spark, tables))
    )
    (sort_plan,) = plans
    assert len(re.findall(r"\bExchange", sort_plan)) == 1 and "name#" not in sort_plan


def test_top_artists_shuffles_once_without_name_columns(
    spark, sample_dir, as_on_a_cluster
):
    top_artists_df = plays.listener_top_artists(spark, str(sample_dir))
    assert top_artists_df.collect()
    assert shuffled_columns(top_artists_df) == [["user_id", "artist_id", "weight"]]
