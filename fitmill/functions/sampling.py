"""Deterministic sampling based on a hash of each row's key.

Unlike `randomSplit` and `rand`, this needs no sort and is stable across repartitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

SEED = 42
TRAIN = "train"
TEST = "test"
_RESOLUTION = 2**32


def uniform(keys: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), *keys), _RESOLUTION) / _RESOLUTION


def train_test_split(
    keys: Sequence[str], train_fraction: float, seed: int = SEED
) -> Column:
    """Assign `'train'` with probability `train_fraction`, else `'test'`. Rows with equal keys get the same split."""
    return F.when(uniform(keys, "split", seed) < train_fraction, TRAIN).otherwise(TEST)


def random_fold(keys: Sequence[str], n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to `n_folds - 1`, independently of `train_test_split`."""
    return (uniform(keys, "fold", seed) * n_folds).cast("int")


def is_train_split() -> Column:
    """Return a predicate on the `split` column that selects training rows."""
    return F.col("split") == TRAIN


def is_test_split() -> Column:
    """Return a predicate on the `split` column that selects test rows."""
    return F.col("split") == TEST
