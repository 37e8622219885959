"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.functions.sampling import uniform

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% test split. Uses CRC32 so other systems can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text`, integer `label` and a random `draw` for up to `max_examples` labelled documents.

    Rows of `labels` with a null `doc_id` or label are dropped, and the rest are deduplicated. The limit keeps the
    labels small enough to broadcast, which avoids shuffling the corpus.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    randomized = valid_labels.withColumn(
        "draw", uniform(["doc_id"], "examples")
    ).orderBy("draw", "doc_id", "label")
    examples = docs.select("doc_id", "text").join(
        F.broadcast(randomized.limit(max_examples)), "doc_id"
    )
    return examples.select("doc_id", "text", "label", "draw")
