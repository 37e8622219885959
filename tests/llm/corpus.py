"""Synthetic test documents."""

import random

from pyspark.sql import DataFrame, functions as F

from fitmill.frames import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "ÄÖ ß   😀 é\x00\x1c end" * 9,
    "long" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "spans size score row key _key _salt _hits _fields n_copies shard_id label end weight n_hit".split()


def make_documents(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way"))
    ).repartition(3)


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = random_words(rng, 1)[0]
    return edited
