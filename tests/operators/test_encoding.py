import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from fitmill.frames import create_small_df
from fitmill.operators import encoding
from fitmill.operators.encoding import Encoding, EncodingWidth, Vocabulary


@pytest.fixture(autouse=True, params=["inline", "joined"])
def vocabulary_size(request, monkeypatch):
    if request.param == "joined":
        request.getfixturevalue("as_on_a_cluster")
        monkeypatch.setattr(encoding, "MAX_INLINE_VALUES", 1)


def make_category_df(spark, categories):
    rows = [(category, "same", index) for index, category in enumerate(categories)]
    return create_small_df(spark, rows, "kind string, one string, x double")


def test_category_indices_match_string_indexer(spark):
    train_df = make_category_df(spark, ["b", "a", "c", "c", None])
    test_df = make_category_df(spark, ["a", "b", "c", "new", None])
    actual = Vocabulary.learn(train_df, ["kind"]).index(test_df, ["kind"]).orderBy("x")
    indexer_model = StringIndexer(
        inputCol="kind", outputCol="kind_index", handleInvalid="keep"
    ).fit(train_df)
    assert actual.collect() == indexer_model.transform(test_df).collect()


def test_ties_are_broken_by_code_point(spark):
    categories = ["", "B", "a", "\uff5e", "\U0001f600"]
    vocab_df = (
        Vocabulary.learn(make_category_df(spark, categories[::-1]), ["kind"])
        .values("kind")
        .orderBy("value_index")
    )
    assert [row.value for row in vocab_df.collect()] == categories


@pytest.mark.parametrize(
    "slots, expected",
    [
        (EncodingWidth.DROP_LAST, [[1, 0], [0, 1], [0, 2]]),
        (EncodingWidth.ONE_EACH, [[1, 0, 0, 1], [0, 1, 1, 1], [0, 0, 2, 1]]),
        (
            EncodingWidth.SPARE_FOR_UNSEEN,
            [[1, 0, 0, 0, 1, 0], [0, 1, 0, 1, 1, 0], [0, 0, 1, 2, 1, 0]],
        ),
    ],
)
def test_loaded_encoding_produces_expected_vectors_and_sparse_entries(
    spark, output_dir, slots, expected
):
    train_df = make_category_df(spark, ["a", "a", ""])
    Encoding.learn(train_df, ["kind", "x", "one"], {"kind": slots, "one": slots}).save(
        output_dir
    )
    loaded = Encoding.load(spark, output_dir)
    rows = (
        loaded.with_vector(
            loaded.with_sparse_entries(make_category_df(spark, ["a", "", "new"]))
        )
        .orderBy("x")
        .collect()
    )
    for row, dense in zip(rows, np.array(expected), strict=True):
        assert row.features.toArray().tolist() == dense.tolist()
        assert (row.width, row.slots, row.slot_values) == (
            len(dense),
            [*np.flatnonzero(dense)],
            [*dense[dense != 0]],
        )
