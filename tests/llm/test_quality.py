import random

import numpy as np
import pyarrow as pa
import pytest

from fitmill.frames import create_small_df
from fitmill.llm.kernels.optimise import sigmoid
from fitmill.llm.quality import (
    OrdinalRegression,
    QualityModel,
    cumulative_link_loss,
    extract_hashed_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words


def test_cumulative_link_loss_and_gradient_match_reference():
    rng = np.random.default_rng(1)
    params = rng.normal(size=15)
    grades = np.arange(12) % 4
    loss, *gradient = cumulative_link_loss(params[:12], params[12:], grades)
    thresholds = np.array(
        [-np.inf, *np.cumsum([params[12], *np.exp(params[13:])]), np.inf]
    )
    likelihoods = sigmoid(thresholds[grades + 1] - params[:12]) - sigmoid(
        thresholds[grades] - params[:12]
    )
    assert loss == pytest.approx(-np.log(likelihoods).mean())
    perturbed_params = params + 1e-7 * np.eye(15)
    numerical_gradient = [
        (cumulative_link_loss(p[:12], p[12:], grades)[0] - loss) / 1e-7
        for p in perturbed_params
    ]
    assert np.concatenate(gradient) == pytest.approx(numerical_gradient, abs=1e-5)


def test_features_are_independent_of_other_texts_in_batch():
    row_indices, *batch_features = extract_hashed_features(
        pa.array(["a b a b c", None, "c a b a b c a b"]), 10
    )
    _, *single_text_features = extract_hashed_features(
        pa.array(["c a b a b c a b"]), 10
    )
    assert np.array_equal(
        np.array(batch_features)[:, row_indices == 2], single_text_features
    )


def test_ordinal_regression_learns_four_grades_from_bounded_sample(spark, tmp_path):
    # The lower the grade, the more words are deliberately corrupted.
    rng = random.Random(1)
    rows = []
    for doc_id in range(800):
        words, clean_fraction = random_words(rng, 150, 500), 0.25 * (doc_id % 4 + 1)
        rows.append(
            (
                doc_id,
                " ".join(
                    word + "#!" * (rng.random() > clean_fraction) for word in words
                ),
            )
        )
    docs = make_documents(
        spark, rows + [(None, text) for text in EDGE_CASE_TEXTS] + rows[:3]
    )
    label_rows = [(doc_id, doc_id % 4) for doc_id in range(600)] + [
        (None, 1),
        (700, None),
    ]
    ratings = create_small_df(spark, label_rows, "doc_id bigint, stars int")
    regression = OrdinalRegression(
        n_grades=4, feature_bits=14, max_examples=500, max_entries=80_000
    )
    regression.fit(docs, ratings, "stars").save(spark, f"{tmp_path}/model.json")
    model = QualityModel.load(spark, f"{tmp_path}/model.json")
    scored = model.transform(docs, min_grade=2).toPandas()

    held_out = scored[scored.doc_id >= 600]
    assert (np.diff(model.thresholds) > 0).all() and (
        held_out.expected_grade - held_out.doc_id % 4
    ).abs().mean() < 0.15
    assert (
        (held_out.tail_probability >= 0.5) == (held_out.doc_id % 4 >= 2)
    ).mean() > 0.97
    assert (
        len(scored) == docs.count()
        and scored.expected_grade.between(0, 3).all()
        and (scored.merit == 0).sum() == 3
    )
    selected = model.select(docs, min_grade=2, min_probability=0.9)
    assert (
        selected.dtypes == docs.dtypes
        and selected.count() == (scored.tail_probability >= 0.9).sum()
    )
    with pytest.raises(ValueError, match="from 0 to 1"):
        OrdinalRegression().fit(docs, ratings, "stars")
