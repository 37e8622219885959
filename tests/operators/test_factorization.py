import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from fitmill.frames import create_small_df
from fitmill.operators import factorization, lookups
from fitmill.operators.factorization import FeedbackColumns
from fitmill.operators.least_squares import (
    SUM_COLUMNS,
    AlsSettings,
    MessageKind,
    AlsStep,
)
from fitmill.operators.lookups import KeyedTable
from tests.helpers import frame, get_physical_plan, rmse, reference_als_step

FEEDBACK = FeedbackColumns("user", "item", "value")
SCHEMA = "user bigint, item bigint, value double"
MESSAGE_SCHEMA = pa.schema(
    dict.fromkeys(["kind", "block", "sender"], pa.int32())
    | dict.fromkeys(["ids", "numbers"], pa.binary())
).empty_table()


@pytest.fixture(scope="module")
def skewed():
    """Feedback with IDs that collide in their low 32 bits, a hot item and many duplicates of one row."""
    rng = np.random.default_rng(0)
    users = rng.integers(-20, 20, 600) << 32
    items = np.where(rng.random(600) < 0.4, 7, rng.integers(30, size=600))
    pdf = pd.DataFrame(
        {"user": users, "item": items, "value": rng.integers(-2, 6, 600).astype(float)}
    )
    negative_pdf = pd.DataFrame({"user": [5, 0], "item": [7, 99], "value": -1.0})
    return pd.concat([pdf, negative_pdf, *[pdf[:1]] * 200], ignore_index=True)


def collect_factors(factor_table: KeyedTable) -> pd.Series:
    return frame(factor_table.table).set_index(factor_table.key).factors.sort_index()


@pytest.mark.parametrize("implicit", [False, True])
def test_iteration_solves_items_then_users(spark, skewed, implicit):
    grid = [AlsSettings(rank=3, iterations=n, implicit=implicit) for n in (1, 2)]
    before, after = FEEDBACK.fit_each(
        create_small_df(spark, skewed.itertuples(index=False), SCHEMA), grid
    )
    item_factors = reference_als_step(
        skewed, "item", "user", "value", collect_factors(before.users), implicit
    )
    user_factors = reference_als_step(
        skewed, "user", "item", "value", item_factors, implicit
    )
    for actual, expected in ((after.items, item_factors), (after.users, user_factors)):
        assert (
            dict(actual.table.select(actual.key, "n_rows").collect())
            == skewed[actual.key].value_counts().to_dict()
        )
        np.testing.assert_allclose(
            np.stack(collect_factors(actual)), np.stack(expected), atol=1e-9
        )


@pytest.mark.parametrize("implicit", [False, True])
def test_salting_hot_keys_across_blocks_preserves_factors(
    spark, skewed, monkeypatch, configure, implicit
):
    hot_user = pd.DataFrame({"user": 3, "item": np.arange(400), "value": 2.0})
    df = create_small_df(
        spark, pd.concat([skewed, hot_user]).itertuples(index=False), SCHEMA
    )
    settings = AlsSettings(rank=3, iterations=2, implicit=implicit)
    block_sizes = []
    original_run = factorization._run
    unsalted = FEEDBACK.fit(df, settings)

    def spy_run(step, entries, messages):
        if step.is_start:
            block_sizes.extend(
                size for _, size in entries.groupBy("block").count().collect()
            )
        return original_run(step, entries, messages)

    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(factorization, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(factorization, "_run", spy_run)
    salted = FEEDBACK.fit(df.repartition(3), settings)
    assert max(block_sizes) < 120
    for expected, actual in (
        (unsalted.users, salted.users),
        (unsalted.items, salted.items),
    ):
        np.testing.assert_allclose(
            np.stack(collect_factors(expected)),
            np.stack(collect_factors(actual)),
            atol=1e-9,
        )


def test_user_factors_and_rmse_match_spark_als(spark, skewed):
    df = create_small_df(
        spark,
        skewed.assign(user=skewed.user.rank(method="dense")).itertuples(index=False),
        SCHEMA,
    )
    spark_model = (
        ALS(rank=3, maxIter=10, regParam=0.1, ratingCol="value", seed=1)
        .setNumBlocks(1)
        .fit(df)
    )
    items, users = (
        KeyedTable(
            key,
            factors_df.selectExpr(
                f"id AS {key}", "cast(features AS array<double>) AS factors"
            ),
            50,
            3,
        )
        for key, factors_df in (
            ("item", spark_model.itemFactors),
            ("user", spark_model.userFactors),
        )
    )
    refitted = KeyedTable("user", FEEDBACK.fit_users(df, items, 0.1), 50, 3)
    np.testing.assert_allclose(
        np.stack(collect_factors(refitted)), np.stack(collect_factors(users)), atol=1e-4
    )
    model = FEEDBACK.fit(df, AlsSettings(rank=3, iterations=10))
    predictions = map(frame, (model.score(df), spark_model.transform(df)))
    errors = [rmse(scored.value, scored.prediction) for scored in predictions]
    assert errors[0] == pytest.approx(errors[1], rel=0.1)


@pytest.mark.parametrize("value", [1e39, -1e160, 1.7e308])
def test_factors_stay_finite_with_extreme_rating(spark, skewed, value):
    df = create_small_df(
        spark, [*skewed.itertuples(index=False), (0, 7, value)], SCHEMA
    )
    assert np.isfinite(
        np.stack(frame(FEEDBACK.fit(df, AlsSettings(iterations=3)).vectors()).factors)
    ).all()


def test_rare_items_receive_vectors_instead_of_equations_with_same_fit(
    spark, monkeypatch
):
    df = spark.range(600).selectExpr(
        "id % 101 AS user", "id % 200 AS item", "id % 5 + 1D AS value"
    )
    settings = AlsSettings(rank=3, iterations=1)
    message_kinds = []
    original_run = factorization._run

    def spy_run(step, entries, messages):
        if step.result == MessageKind.ITEM_RESULT:
            message_kinds.append({row.kind for row in messages.collect()})
        return original_run(step, entries, messages)

    monkeypatch.setattr(factorization, "_run", spy_run)
    mirrored = FEEDBACK.fit(df, settings)
    monkeypatch.setattr(factorization, "MIRRORED_ROWS_PER_BLOCK", 0)
    summed = FEEDBACK.fit(df, settings)
    assert message_kinds == [{MessageKind.VECTOR}, {MessageKind.EQUATIONS}]
    np.testing.assert_allclose(
        np.stack(collect_factors(mirrored.users)),
        np.stack(collect_factors(summed.users)),
        atol=1e-9,
    )


def test_checkpoints_do_not_accumulate_across_iterations(spark, skewed, monkeypatch):
    monkeypatch.setattr(factorization, "ITERATIONS_PER_CHECKPOINT", 1)
    df = create_small_df(spark, skewed.itertuples(index=False), SCHEMA)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    snapshots = []
    original_run = factorization._run

    def spy_run(*args):
        snapshots.append(set(checkpoint_dir.glob("*/rdd-*")))
        return original_run(*args)

    monkeypatch.setattr(factorization, "_run", spy_run)
    model = FEEDBACK.fit(df, AlsSettings(rank=2, iterations=3))
    assert max(len(checkpoints - snapshots[0]) for checkpoints in snapshots) == 1
    assert len(collect_factors(model.users)) == skewed.user.nunique()


def test_predictions_survive_model_checkpoint_cleanup(spark, skewed, monkeypatch):
    df = create_small_df(spark, skewed.itertuples(index=False), SCHEMA)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints = set()
    expected = []
    score_with_each = factorization.score_with_each

    def spy_score_with_each(models, pairs):
        checkpoints.update(checkpoint_dir.glob("*/rdd-*"))
        expected.extend(score_with_each(models, pairs).collect())
        return score_with_each(models, pairs)

    monkeypatch.setattr(factorization, "score_with_each", spy_score_with_each)
    predictions_df = FEEDBACK.predict_each(
        df, [AlsSettings(reg_param, 2, 1) for reg_param in (0.1, 1.0)], df
    )
    assert len(checkpoints - set(checkpoint_dir.glob("*/rdd-*"))) >= 2
    assert len(expected) == len(skewed) and sorted(predictions_df.collect()) == sorted(
        expected
    )


def test_block_does_not_materialize_all_user_equations_at_once():
    n_rows, settings = 200_000, AlsSettings()
    ids = {
        "own": np.arange(n_rows),
        "other": np.arange(n_rows) % 20,
        "other_block": np.zeros(n_rows, np.int32),
    }
    entries = pa.table(
        ids
        | {"is_mirrored": np.zeros(n_rows, bool)}
        | dict.fromkeys(SUM_COLUMNS, np.ones(n_rows))
    )
    messages = AlsStep(settings, 1, is_start=True).run(0, entries, MESSAGE_SCHEMA)
    messages = AlsStep(settings, 1).run(0, entries[:0], messages)
    tracemalloc.start()
    try:
        result = AlsStep(settings, 1, result=MessageKind.USER_RESULT).run(
            0, entries, messages
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 400 * n_rows
    np.testing.assert_allclose(
        result["factors"][:20].to_pylist(), result["factors"][-20:].to_pylist()
    )


def test_block_batches_items_into_one_message_per_destination():
    items = np.arange(1000)
    ids = {
        "own": items % 7,
        "other": items,
        "other_block": (items % 4).astype(np.int32),
    }
    entries = pa.table(
        ids
        | {"is_mirrored": np.zeros(1000, bool)}
        | dict.fromkeys(SUM_COLUMNS, np.ones(1000))
    )
    messages = AlsStep(AlsSettings(rank=3), 4, is_start=True).run(
        0, entries, MESSAGE_SCHEMA
    )
    assert messages["block"].to_pylist() == [0, 1, 2, 3]
    assert (
        np.frombuffer(messages["ids"][1].as_py(), np.int64).tolist()
        == items[1::4].tolist()
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_fit_users_shuffles_partial_sums_only_for_hot_users(
    spark, skewed, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(lookups, "ROWS_PER_SALT", 50)
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    vectors = pd.Series(list(np.random.default_rng(0).normal(size=(100, 3))))
    items = KeyedTable(
        "item",
        create_small_df(spark, vectors.items(), "item bigint, factors array<double>"),
        100,
        3,
    )
    users_df = FEEDBACK.fit_users(
        create_small_df(spark, skewed.itertuples(index=False), SCHEMA), items, 0.1
    )
    assert ("partial_sum((target" in get_physical_plan(users_df)) == is_large
    actual = frame(users_df).set_index("user").sort_index()
    assert actual.n_rows.to_dict() == skewed.user.value_counts().to_dict()
    expected = reference_als_step(skewed, "user", "item", "value", vectors, False)
    np.testing.assert_allclose(np.stack(actual.factors), np.stack(expected), atol=1e-9)
