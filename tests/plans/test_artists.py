from dataclasses import replace

import numpy as np
import pytest

from fitmill.operators.factorization import FeedbackColumns
from fitmill.plans import artists, plays_sql
from tests.helpers import (
    assert_ranked,
    assert_share,
    frame,
    reference_als_step,
    read_output,
)

PAIR_KEYS = ["user_id", "artist_id"]


@pytest.fixture(scope="module")
def plays(duck):
    pdf = frame(duck.sql(f"{plays_sql.VALID_PLAYS} ORDER BY ALL"))
    return pdf.assign(weight_scaled=(pdf.weight - pdf.weight.mean()) / pdf.weight.std())


@pytest.fixture(scope="module")
def n_popular_hits(plays):
    """Hit count of a popularity baseline that recommends the ten artists with the most listeners to every user."""
    return plays.groupby("artist_id").user_id.nunique().nlargest(10).sum()


def test_recommender_results_and_output_files(
    spark, tables, duck, output_dir, plays, n_popular_hits
):
    result = frame(artists.artist_recommender(spark, tables, output_dir))
    catalogue = frame(duck.sql("FROM artists"))
    n_played = plays.groupby("user_id").artist_id.nunique()
    assert_ranked(result, "user_id", "artist_id", 10)
    assert len(result.merge(catalogue)) == len(result)
    assert n_played.index[n_played >= 20].isin(result.user_id).all()
    assert len(result.merge(plays[PAIR_KEYS].drop_duplicates())) >= 1.5 * n_popular_hits

    assert read_output(output_dir, "test_predictions").prediction.notna().all()
    featured = result[result.user_id == 939].sort_values("rank", ignore_index=True)
    assert read_output(output_dir, "featured_recommendations").equals(featured)
    history = (
        plays[plays.user_id == 939]
        .merge(catalogue)
        .sort_values(["weight", "artist_id"], ascending=[False, True])
    )
    columns = ["name", "weight"]
    assert (
        read_output(output_dir, "featured_history")[columns].values.tolist()
        == history[columns].values.tolist()
    )


def test_preferred_pairs_score_higher(spark, tables, output_dir, plays):
    result = frame(
        artists.artist_pair_scores(spark, tables, output_dir).orderBy(
            *PAIR_KEYS, "weight_scaled"
        )
    )
    training = result[result.split == "train"]
    assert result[PAIR_KEYS].equals(plays[PAIR_KEYS])
    np.testing.assert_allclose(result.weight_scaled, plays.weight_scaled)
    assert_share(result.split == "train", 0.8)
    has_factors = result.user_id.isin(training.user_id) & result.artist_id.isin(
        training.artist_id
    )
    assert result.prediction.notna().equals(has_factors)
    for _, split_pdf in result.dropna().groupby("split"):
        means = split_pdf.prediction.groupby(split_pdf.weight_scaled > 0).mean()
        assert means[True] >= means[False] + (0.05 if len(split_pdf) >= 2000 else 0)

    summary = read_output(output_dir, "test_distributions").set_index("measure")
    np.testing.assert_allclose(
        summary, result[result.split == "test"].dropna()[summary.index].describe().T
    )


def test_raw_factors_are_optimal_for_summed_counts(spark, tables, plays):
    result = (
        frame(artists.artist_factors(spark, tables))
        .set_index(["side", "id"])
        .sort_index()
    )
    pairs = plays[plays.weight > 0].groupby(PAIR_KEYS, as_index=False).weight.sum()
    for side in ("user", "artist"):
        assert (
            result.n_pairs[side].to_dict()
            == pairs[f"{side}_id"].value_counts().to_dict()
        )
    user_factors = result.factors["user"]
    item_factors = result.factors["artist"]
    expected = reference_als_step(
        pairs, *PAIR_KEYS, "weight", item_factors, implicit=True
    )
    np.testing.assert_allclose(np.stack(user_factors), np.stack(expected), atol=1e-3)

    played_score = (
        (
            np.stack(user_factors[pairs.user_id])
            * np.stack(item_factors[pairs.artist_id])
        )
        .sum(axis=1)
        .mean()
    )
    assert played_score > max(
        0.5,
        2 * np.stack(user_factors).mean(axis=0) @ np.stack(item_factors).mean(axis=0),
    )


def test_standardised_factors_are_optimal(spark, tables, plays):
    result = (
        frame(artists.artist_standardised_factors(spark, tables))
        .set_index(["side", "id"])
        .sort_index()
    )
    expected = reference_als_step(
        plays, *PAIR_KEYS, "weight_scaled", result.factors["artist"], implicit=True
    )
    np.testing.assert_allclose(
        np.stack(result.factors["user"]), np.stack(expected), atol=1e-3
    )


def test_recommendation_overlap_with_play_history(spark, tables, plays, n_popular_hits):
    result = frame(artists.artist_recs_vs_history(spark, tables).orderBy("user_id"))
    for row, (user_id, history) in zip(
        result.itertuples(), plays.groupby("user_id"), strict=True
    ):
        hits = history[history.artist_id.isin(row.recommended)]
        assert len(row.recommended) == len(set(row.recommended)) == 10
        assert (row.user_id, row.n_played) == (user_id, history.artist_id.nunique())
        assert (row.n_known, row.known_weight) == (
            hits.artist_id.nunique(),
            hits.weight.sum(),
        )
    assert result.n_known.sum() >= 1.5 * n_popular_hits


def test_recall_beats_random_baseline_for_both_scalings(spark, tables, plays):
    result = frame(artists.artist_weight_scaling_comparison(spark, tables))
    assert (
        sorted(result.scaling) == ["raw", "standardised"]
        and result.n_held_out.nunique() == 1
    )
    assert result.recall.equals(result.n_recovered / result.n_held_out)
    assert (result.recall > 3 * 10 / plays.artist_id.nunique()).all()


def test_recall_and_precision_match_brute_force_scoring(
    spark, tables, plays, monkeypatch
):
    recorded_fits = {}
    original_fit = FeedbackColumns.fit

    def fit_and_record(feedback, df, settings):
        recorded_fits[feedback] = frame(df), original_fit(
            feedback, df, replace(settings, iterations=2)
        )
        return recorded_fits[feedback][1]

    monkeypatch.setattr(FeedbackColumns, "fit", fit_and_record)
    actual = (
        artists.artist_weight_scaling_comparison(spark, tables)
        .filter("scaling = 'raw'")
        .first()
    )
    training, model = recorded_fits[artists.TOTAL_WEIGHT_FEEDBACK]
    users, items = (
        frame(side.table).set_index(side.key).factors.sort_index()
        for side in (model.users, model.items)
    )
    scores = np.stack(users) @ np.stack(items).T
    scores[
        users.index.get_indexer(training.user_id),
        items.index.get_indexer(training.artist_id),
    ] = -np.inf
    top_ten = items.index.to_numpy()[np.argsort(-scores, kind="stable")[:, :10]]
    recommended = {
        (user, artist)
        for user, top_artists in zip(users.index, top_ten)
        for artist in top_artists
    }
    held_out = set(map(tuple, plays[plays.weight > 0][PAIR_KEYS].values)) - set(
        map(tuple, training[PAIR_KEYS].values)
    )
    assert actual.recall == pytest.approx(len(recommended & held_out) / len(held_out))
    assert actual.precision == pytest.approx(
        len(recommended & held_out) / len(recommended)
    )
