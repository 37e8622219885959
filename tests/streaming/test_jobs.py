"""Check that streaming jobs match their batch results despite out-of-order input and injected failures."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitmill import filesystem
from fitmill.operators.factorization import FactorModel
from fitmill.plans import ratings, rides, rides_sql
from fitmill.sources.catalog import ARTISTS, PLAYS, REC_REQUESTS
from fitmill.streaming import feedback, feedback_sql, monitoring, monitoring_sql, tastes
from fitmill.streaming.sinks import BatchLog
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    rmse,
    reference_elastic_net,
)


@pytest.fixture
def run_with_failures(spark, tables, tmp_path, output_dir, monkeypatch):
    def noop():
        pass

    def fail(*_):
        raise OSError("simulated failure")

    def run(
        job,
        table_name,
        uses_log=True,
        n_batches=3,
        after_each=noop,
        after_crash=noop,
        **options,
    ):
        table = pq.read_table(f"{tables}/{table_name}.parquet")
        landing_dir = tmp_path / f"{table_name}.parquet"
        batches = np.array_split(
            np.random.default_rng(0).permutation(len(table)), n_batches
        )
        landing_dir.mkdir()
        for batch_id, row_indices in enumerate(batches):
            pq.write_table(table.take(row_indices), landing_dir / f"{batch_id}.parquet")
            if batch_id == 2 and uses_log:
                # Simulate a crash after the batch's files are written but before they are marked complete.
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="simulated"
                ):
                    patch.setattr(filesystem, "touch", fail)
                    job(spark, str(tmp_path), output_dir, **options)
                after_crash()
            result = job(spark, str(tmp_path), output_dir, **options)
            after_each()
            if batch_id == 1:
                # Simulate a crash between the sink write and the checkpoint commit, so Spark replays the batch.
                for name in ("1", ".1.crc"):
                    Path(output_dir, "checkpoint", "commits", name).unlink()
        return result

    return run


def test_best_model_is_published_and_survives_failed_run(
    spark, tables, duck, output_dir, monkeypatch
):
    result = tastes.movie_retrain_and_publish(spark, tables, output_dir)
    holdout_sql = f"SELECT user_id, movie_id, rating FROM ({feedback_sql.LATEST_RATINGS}) WHERE rated_at >= 1727740800"
    assert_matches_sql(
        result.select("user_id", "movie_id", "rating"), duck, holdout_sql
    )
    comparable_df = frame(result).dropna()
    best_model = min(
        ["current", "candidate"],
        key=lambda name: rmse(
            comparable_df.rating, comparable_df[f"prediction_{name}"]
        ),
    )
    assert set(comparable_df.published) == {best_model}

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "write_json", lambda *_: 1 / 0)
        tastes.movie_retrain_and_publish(
            spark, tables, output_dir, candidate_until="2023-01-01"
        )
    rescored_df = frame(
        FactorModel.load(spark, f"{output_dir}/published").score(result)
    )
    np.testing.assert_allclose(
        rescored_df.prediction, rescored_df[f"prediction_{best_model}"]
    )


def test_play_totals_from_text_files_are_unchanged_without_new_input(
    spark, tables, duck, tmp_path, output_dir
):
    PLAYS.export(PLAYS.read(spark, tables), str(tmp_path))
    for _ in range(2):
        result = feedback.stream_play_totals(spark, str(tmp_path), output_dir)
        assert_matches_sql(result, duck, feedback_sql.PLAY_TOTALS)


def test_single_file_can_be_streamed(spark, tables, duck, output_dir):
    assert_matches_sql(
        feedback.stream_play_totals(spark, tables, output_dir),
        duck,
        feedback_sql.PLAY_TOTALS,
    )


def test_wine_accuracy(spark, run_with_failures, duck, output_dir):
    result = run_with_failures(monitoring.stream_wine_accuracy, "wine_lines")
    assert_matches_sql(result, duck, monitoring_sql.WINE_ACCURACY)
    accuracy_log = BatchLog(spark, f"{output_dir}/accuracy", result.schema)
    assert accuracy_log.read().count() == 3
    assert_same_rows(accuracy_log.read_latest().collect(), result.collect())
    quarantined = frame(
        BatchLog(spark, f"{output_dir}/quarantine", "line_no bigint").read()
    ).line_no
    assert quarantined.is_unique and len(quarantined) == result.first().n_rejected


def test_rating_error_by_month(spark, tables, run_with_failures, duck, tmp_path):
    ratings.movie_mean_predictions(spark, tables, str(tmp_path))
    path = str(tmp_path / "predictions")
    result = run_with_failures(
        monitoring.stream_rating_error_by_month, "ratings", predictions_path=path
    )
    assert_matches_sql(result, duck, monitoring_sql.RATING_ERROR_BY_MONTH)


def test_ride_model_refresh(spark, run_with_failures, duck, output_dir):
    result = run_with_failures(monitoring.stream_ride_model_refresh, "ride_days")
    days = frame(duck.sql(rides_sql.COMPLETE_DAYS))
    intercept, coefficients = reference_elastic_net(
        days[list(rides.FEATURES)], days.cnt, strength=1.0, l1_ratio=0.0
    )
    terms = [("intercept", intercept), *zip(rides.FEATURES, coefficients)]
    assert_same_rows(
        result.collect(), [(*term, len(days)) for term in terms], tolerance=1e-7
    )
    assert (
        BatchLog(spark, f"{output_dir}/model", result.schema).read().count() == 3 * 12
    )
