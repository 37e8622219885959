import random

import numpy as np
import pytest

from fitmill.frames import create_small_df
from fitmill.llm.toxicity import KneserNeyClassifier, ToxicityModel, fit_kneser_ney
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words


def reference_bigram_probabilities(counts, is_discriminative):
    """Return all bigram probabilities from a dense count array of shape (classes, contexts, symbols)."""
    bigram_ids = np.flatnonzero(counts.sum(axis=0))
    models = fit_kneser_ney(
        is_discriminative.shape,
        bigram_ids,
        counts.reshape(2, -1)[:, bigram_ids],
        is_discriminative.ravel()[bigram_ids],
    )
    return models.probabilities(np.arange(is_discriminative.size)).reshape(counts.shape)


def fit_model(spark, examples):
    """Fit a toxicity model on (text, label) pairs."""
    texts, labels = zip(*examples)
    labels = create_small_df(spark, enumerate(labels), "doc_id bigint, toxic int")
    return KneserNeyClassifier().fit(
        make_documents(spark, enumerate(texts)), labels, "toxic"
    )


def test_class_models_are_normalised_and_differ_only_with_discriminative_bigrams():
    counts = (
        np.random.default_rng(1).poisson([[[2.0]], [[0.3]]], (2, 5, 9)).astype(float)
    )
    counts[:, 4] = counts[:, :, 8] = 0
    probs = reference_bigram_probabilities(counts, np.arange(45).reshape(5, 9) % 4 == 0)
    assert probs.min() > 0 and probs.sum(axis=2) == pytest.approx(np.ones((2, 5)))
    assert not np.allclose(*probs) and np.allclose(
        *reference_bigram_probabilities(counts, np.zeros((5, 9), bool))
    )


def test_backoff_uses_continuation_counts():
    counts = np.array(
        [[[100, 1, 0], [0, 1, 0], [0, 1, 0], [0, 0, 4]], np.zeros((4, 3))]
    )
    unigrams = (np.array([1, 3, 1]) - 0.75) / 5 + 3 * 0.75 / 5 * np.array([2, 4, 2]) / 8
    expected = np.array([0, 0, 3.25]) / 4 + 0.75 / 4 * unigrams
    assert reference_bigram_probabilities(counts, np.zeros((4, 3), bool))[
        0, 3
    ] == pytest.approx(expected)


def test_learns_toxic_words_stems_and_phrases(spark, tmp_path):
    # The insults are synthetic. Non-toxic texts contain both words of the toxic phrase, in reverse order.
    rng, rows = random.Random(1), []
    for doc_id in range(1500):
        words = random_words(rng, rng.randrange(20, 60), 2000)
        insults = ["“GRÖBNIK”", f"snarfle{rng.randrange(10**6)}", "go away"]
        words.insert(
            rng.randrange(20), rng.choice(insults) if doc_id % 5 == 0 else "away go"
        )
        rows.append((doc_id, " ".join(words)))
    docs = make_documents(
        spark, rows + [(None, text) for text in EDGE_CASE_TEXTS] + rows[:3]
    )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1200)] + [
        (0, 1),
        (None, 1),
        (1300, None),
    ]
    model = KneserNeyClassifier().fit(
        docs, create_small_df(spark, label_rows, "doc_id bigint, toxic int"), "toxic"
    )
    model.save(spark, f"{tmp_path}/model.json")
    scored = (
        ToxicityModel.load(spark, f"{tmp_path}/model.json").transform(docs).toPandas()
    )

    held_out = scored[scored.doc_id >= 1200]
    assert ((held_out.score >= 0.5) == (held_out.doc_id % 5 == 0)).mean() > 0.98
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()
    assert scored[scored.evidence.isna()].score.tolist() == pytest.approx(
        [0.2] * 3, abs=0.01
    )


def test_large_mislabelled_examples_do_not_dominate_training(spark):
    # The insult is synthetic.
    rng = random.Random(1)

    def make_text(n_words, n_insults):
        words = random_words(rng, n_words, 20_000) + ["gröbnik"] * n_insults
        return " ".join(rng.sample(words, len(words)))

    examples = [(make_text(200, 5 * label), label) for label in [1, 0, 0, 0] * 100]
    model = fit_model(
        spark, examples[:300] + [(make_text(200_000, 0), 1) for _ in range(4)]
    )
    scored = model.transform(
        create_small_df(spark, examples[300:], "text string, toxic int")
    ).collect()
    assert all((row.score >= 0.5) == row.toxic for row in scored)


def test_fit_learns_all_discriminative_words_or_raises_on_size_limit(
    spark, monkeypatch
):
    # The insults are synthetic.
    rng = random.Random(1)
    insults = [f"x{i}" for i in range(6000)]
    toxic = [
        rng.sample(insults[start : start + 100], 100)
        for start in range(0, len(insults), 100)
        for _ in range(12)
    ]
    non_toxic = [random_words(rng, 100, 20_000) for _ in range(3 * len(toxic))]
    examples = [
        (" ".join(words), label)
        for label, texts in enumerate([non_toxic, toxic])
        for words in texts
    ]
    scored = fit_model(spark, examples).transform(
        make_documents(spark, enumerate(f"{word} " * 3 for word in insults))
    )
    assert scored.where("evidence > 1").count() == len(insults)
    monkeypatch.setattr("fitmill.llm.toxicity.MAX_MODEL_ENTRIES", 1000)
    with pytest.raises(ValueError, match="more than 1000 entries"):
        fit_model(spark, examples)
