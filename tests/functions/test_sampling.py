from fitmill.functions.sampling import random_fold, train_test_split
from tests.helpers import assert_share, frame


def test_splits_folds_and_seeds_are_unbiased_and_independent(spark):
    sampling_columns = {
        "split": train_test_split(["id"], 0.7),
        "reseeded": train_test_split(["id"], 0.7, seed=1),
        "fold": random_fold(["id"], 3),
    }
    pdf = frame(spark.range(-15_000, 15_000).withColumns(sampling_columns))
    assert set(pdf.fold) == {0, 1, 2}
    for fold in range(3):
        assert_share(pdf.fold == fold, 1 / 3)
    for group_key in (pdf.fold, pdf.reseeded, pdf.id // 5_000, pdf.id % 10):
        for _, splits in pdf.split.groupby(group_key):
            assert_share(splits == "train", 0.7)
