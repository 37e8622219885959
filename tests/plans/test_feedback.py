"""Tests for ratings and play-count jobs whose results or output files are not covered by reference SQL."""

from pathlib import Path

import pandas as pd
import pytest

from fitmill.frames import create_small_df
from fitmill.operators import lookups
from fitmill.plans import plays, plays_sql, quality, ratings, ratings_sql
from fitmill.sources.catalog import ARTISTS, PLAYS, RATINGS
from tests.helpers import assert_same_rows, assert_share, frame, read_output


def test_split_is_unbiased_and_independent_of_input_partitioning(
    spark, tables, duck, output_dir
):
    result = ratings.ratings_train_test_split(spark, tables)
    assert_same_rows(
        result.drop("split").collect(),
        duck.execute(ratings_sql.VALID_RATINGS).fetchall(),
    )
    distinct = frame(result.distinct())
    is_train = distinct.split == "train"
    assert_share(is_train, 0.8)
    for column in ("user_id", "movie_id", "rating"):
        for _, flags in is_train.groupby(distinct[column]):
            if len(flags) >= 100:
                assert_share(flags, 0.8)

    RATINGS.read(spark, tables).repartition(5, "movie_id").write.parquet(
        RATINGS.path(output_dir)
    )
    assert_same_rows(
        ratings.ratings_train_test_split(spark, output_dir).collect(), result.collect()
    )


def test_exported_file_names_sort_in_row_order(
    spark, tables, output_dir, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("fitmill.sources.layouts.FILES_PER_RANGE", 3)
    result = ratings.ratings_sorted_export(spark, tables, output_dir)
    files = sorted(Path(output_dir, "ratings.csv").glob("*/*.csv"))
    exported = pd.concat(map(pd.read_csv, files), ignore_index=True)
    assert len(files) > len({file.parent for file in files}) > 1
    pd.testing.assert_frame_equal(exported, frame(result.orderBy("row_no")))


def test_validation_writes_each_row_to_one_status_partition(spark, tables, output_dir):
    counts = dict(
        ratings.ratings_load_validated(spark, tables, output_dir)
        .select("status", "n_rows")
        .collect()
    )
    valid_ratings = read_output(output_dir, "ratings/status=ok")
    all_ratings = read_output(output_dir, "ratings")
    assert (
        len(valid_ratings) == counts["ok"]
        and valid_ratings.rating.isin(ratings.HALF_STARS).all()
    )
    assert all_ratings.status.value_counts().to_dict() == counts
    assert all_ratings.raw_rating[all_ratings.status == "off_scale"].notna().all()


def test_row_ids_are_unique_and_written_to_output(spark, tables, output_dir):
    result = plays.plays_row_ids(spark, tables, output_dir)
    ids = frame(result).row_id
    assert ids.is_unique and ids.min() >= 0
    assert_same_rows(
        result.drop("row_id").collect(), PLAYS.read(spark, tables).collect()
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/plays").collect(), result.collect()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [lookups.MAX_BROADCAST_BYTES, 0])
def test_top_artists_handles_dirty_data_and_hot_user(
    spark, output_dir, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    # Synthetic data: the artists table duplicates artist 2 and omits artist 9, and some play counts are unparseable.
    artists = [
        (1, "one", None),
        (2, "two", None),
        (2, "two", None),
        (3, None, None),
        (4, "one", None),
    ]
    rows = [(7, 1, "1")] * 200 + [(7, 9, "900"), (7, 4, "200"), (7, 3, "0")]
    rows += [
        (8, 9, "50"),
        (8, 1, "3"),
        (8, 1, "3"),
        (8, 2, "5"),
        (8, 4, "4"),
        (6, 9, "1"),
    ]
    rows += [(None, 1, "1"), (8, None, "1"), (8, 4, None), (8, 4, "7.5")]
    create_small_df(
        spark, artists, "artist_id bigint, name string, url string"
    ).write.parquet(ARTISTS.path(output_dir))
    create_small_df(
        spark, rows, "user_id bigint, artist_id bigint, weight string"
    ).write.parquet(PLAYS.path(output_dir))
    expected = [(7, 1, 1, "one", 200), (7, 2, 4, "one", 200), (7, 3, 3, None, 0)]
    expected += [(8, 1, 1, "one", 6), (8, 2, 2, "two", 5), (8, 3, 2, "two", 5)]
    assert_same_rows(
        plays.listener_top_artists(spark, output_dir, k=3).collect(), expected
    )


def test_size_estimates_are_within_tolerance(spark, tables, duck):
    sizes = {
        row.dataset: row[1:]
        for row in quality.feedback_size_approx(spark, tables).collect()
    }
    sources = {
        "ratings": (ratings_sql.VALID_RATINGS, "movie_id"),
        "plays": (plays_sql.VALID_PLAYS, "artist_id"),
    }
    for dataset, (source_sql, item_col) in sources.items():
        counts = f"count(*), count(DISTINCT user_id), count(DISTINCT {item_col}), count(DISTINCT (user_id, {item_col}))"
        (exact,) = duck.execute(f"SELECT {counts} FROM ({source_sql})").fetchall()
        assert sizes[dataset][0] == exact[0] and sizes[dataset] == pytest.approx(
            exact, rel=0.03
        )
