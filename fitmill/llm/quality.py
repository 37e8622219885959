"""Score document quality with cumulative-link ordinal regression (McCullagh, 1980) on hashed text features.

All grades share one weight vector, which gives each text a latent score, `merit`. Ordered thresholds convert the score
into a distribution over grades: P(grade > k) = sigmoid(merit - threshold[k]).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill import filesystem
from fitmill.functions.arrays import GOLDEN_RATIO, mark_run_starts, mix_hash64
from fitmill.llm.columns import group_values_by_row, make_text_udf, with_struct_fields
from fitmill.llm.examples import get_labelled_examples
from fitmill.llm.kernels.arrays import (
    offsets_to_segment_ids,
    stable_argsort,
    value_counts,
)
from fitmill.llm.kernels.optimise import log_sigmoid, minimise, sigmoid
from fitmill.llm.kernels.texts import NON_WHITESPACE, Words, hash_bytes
from fitmill.runtime import store

SUFFIX_BYTES = 3
LONG_WORD_BYTES = 15

# Character class of each byte: lowercase, uppercase, digit, non-ASCII or other.
_BYTE_CLASSES = np.array(
    [
        (
            byte.islower(),
            byte.isupper(),
            byte.isdigit(),
            not byte.isascii(),
            True,
        ).index(True)
        for byte in map(int.to_bytes, range(256))
    ]
)


def extract_hashed_features(
    texts: pa.Array, n_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse feature matrix in COO format: row indices, feature indices and values.

    Each word yields six tokens: the word, its suffix, its shape, the whitespace after it, and the distances to the
    previous occurrences of the word and of the trigram it ends. Values are length-normalised as
    `sqrt(token count / word count)`.
    """
    words = Words.of(texts, NON_WHITESPACE, lower_case=False)
    data = words.texts.data
    rows = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    shapes = np.minimum(lengths, LONG_WORD_BYTES)
    suffix_lengths = np.minimum(lengths, SUFFIX_BYTES)
    for position in (words.starts, words.starts + lengths // 2, words.ends - 1):
        shapes = shapes << 3 | _BYTE_CLASSES[data[position]]
    trigrams = hashes
    word_indices = np.arange(len(rows)) - words.offsets[rows]
    for lag in (1, 2):
        trigrams = trigrams * GOLDEN_RATIO + np.roll(hashes, lag) * (
            word_indices >= lag
        )
    feature_groups = [
        hashes,
        hash_bytes(data, words.ends - suffix_lengths, suffix_lengths),
        shapes,
        data[words.ends],
    ]
    feature_groups += [
        _repeat_distance_buckets(hashes, rows),
        _repeat_distance_buckets(trigrams, rows),
    ]

    keys = [
        rows << n_bits
        | (mix_hash64(tokens.astype(np.uint64) << 3 | group_id) >> 64 - n_bits).view(
            np.int64
        )
        for group_id, tokens in enumerate(feature_groups)
    ]
    keys, counts = value_counts(np.concatenate(keys))
    return (
        keys >> n_bits,
        keys & (1 << n_bits) - 1,
        np.sqrt(counts / words.counts[keys >> n_bits]),
    )


def _repeat_distance_buckets(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each token's previous occurrence in its text, or 0 if there is none."""
    keys = tokens >> 24
    order = stable_argsort(keys)
    distances = np.zeros(len(keys))
    distances[order] = np.diff(order, prepend=0) * ~mark_run_starts(
        keys[order], rows[order]
    )
    return np.frexp(distances)[1]


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with weights for `2 ** n` hashed features and ascending thresholds between zero-based grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def transform(self, docs: DataFrame, min_grade: int = 1) -> DataFrame:
        """Add `merit`, `expected_grade` and `tail_probability`, which is P(grade >= `min_grade`).

        Each row is scored independently on its full text. A text without words has a `merit` of 0.
        """
        return with_struct_fields(
            docs, self._grader(docs.sparkSession, min_grade)("text")
        )

    def select(
        self, docs: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter `docs` to rows where P(grade >= `min_grade`) is at least `min_probability`, adding no columns."""
        return docs.filter(
            self._grader(docs.sparkSession, min_grade)("text")["tail_probability"]
            >= min_probability
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        filesystem.write_json(
            spark, path, {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a saved model."""
        return cls(
            **{
                name: np.array(values)
                for name, values in filesystem.read_json(spark, path).items()
            }
        )

    def _grader(self, spark: SparkSession, min_grade: int):
        if not 1 <= min_grade <= len(self.thresholds):
            raise ValueError(
                f"The least grade must lie from 1 to {len(self.thresholds)}"
            )
        weights = spark.sparkContext.broadcast(self.weights)
        thresholds = self.thresholds

        def predict(texts: pa.Array) -> dict:
            rows, features, values = extract_hashed_features(
                texts, len(weights.value).bit_length() - 1
            )
            scores = np.bincount(rows, values * weights.value[features], len(texts))
            probs = sigmoid(scores[:, None] - thresholds)
            return {
                "merit": scores,
                "expected_grade": probs.sum(axis=1),
                "tail_probability": probs[:, min_grade - 1],
            }

        return make_text_udf(
            predict, "merit double, expected_grade double, tail_probability double"
        )


@dataclass(frozen=True)
class OrdinalRegression:
    """An estimator that fits a `QualityModel` to ratings from 0 to `n_grades - 1`.

    Features are computed on the cluster, and the weights are fitted on the driver from a bounded random sample.

    Attributes:
        max_examples: The maximum number of labelled documents in the sample.
        max_entries: The limit on non-zero feature values in the sample. The document that reaches it is the last kept.
        penalty: The L2 regularisation strength. Adds `penalty / 2 * ||weights||^2` to the mean negative log-likelihood.
    """

    n_grades: int = 2
    feature_bits: int = 18
    penalty: float = 1e-4
    n_steps: int = 40
    max_examples: int = 20_000
    max_entries: int = 3_000_000

    def fit(self, docs: DataFrame, ratings: DataFrame, label_col: str) -> QualityModel:
        """Fit a model on the documents that have a `label_col` value in `ratings`, matched on `doc_id`.

        One empty pseudo-example per grade keeps the thresholds finite. With no ratings, all grades are therefore
        equally likely.
        """

        def featurise(texts: pa.Array) -> dict:
            rows, *entries = extract_hashed_features(texts, self.feature_bits)
            return dict(
                zip(
                    ["features", "values"],
                    (
                        group_values_by_row(len(texts), rows, pa.array(e))
                        for e in entries
                    ),
                )
            )

        examples = get_labelled_examples(docs, ratings, label_col, self.max_examples)
        featurise_udf = make_text_udf(
            featurise, "features array<int>, values array<float>"
        )
        examples = store(
            with_struct_fields(examples, featurise_udf("text")).drop("text")
        )
        sizes = (
            examples.select("draw", F.size("features").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), self.max_entries)
        sample = (
            examples.filter(F.col("draw") <= sizes["draw"][cutoff].as_py())
            if cutoff < len(sizes)
            else examples
        )
        return self._fit_sample(
            sample.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
        )

    def _fit_sample(self, sample: pa.Table) -> QualityModel:
        grades = np.append(sample["label"].to_numpy(), np.arange(self.n_grades))
        if self.n_grades < 2 or grades.min() < 0 or grades.max() >= self.n_grades:
            raise ValueError(
                f"Ratings must run from 0 to {self.n_grades - 1}, over at least two grades"
            )
        features, values = (
            sample[name].combine_chunks() for name in ("features", "values")
        )
        sizes = np.append(
            features.value_lengths().to_numpy(), np.zeros(self.n_grades, np.int64)
        )
        features, values = features.flatten().to_numpy(), values.flatten().to_numpy()
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        n_weights = 1 << self.feature_bits

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:n_weights]
            gaps = params[n_weights:]
            scores = np.zeros(len(grades))
            scores[sizes > 0] = np.add.reduceat(weights[features] * values, starts)
            loss, d_scores, d_gaps = cumulative_link_loss(scores, gaps, grades)
            d_weights = (
                np.bincount(features, np.repeat(d_scores, sizes) * values, n_weights)
                + self.penalty * weights
            )
            return loss + self.penalty / 2 * np.square(weights).sum(), np.append(
                d_weights, d_gaps
            )

        fitted_params = minimise(
            objective, np.zeros(n_weights + self.n_grades - 1), self.n_steps
        )
        return QualityModel(
            fitted_params[:n_weights], _gaps_to_thresholds(fitted_params[n_weights:])
        )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Convert the first threshold and subsequent log gaps to thresholds, which are ordered for any input."""
    return np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))


def cumulative_link_loss(
    scores: np.ndarray, gaps: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean negative log-likelihood of `grades` and its gradients with respect to `scores` and `gaps`."""
    bounds = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    low = bounds[grades] - scores
    high = bounds[grades + 1] - scores
    # Factor sigmoid(high) - sigmoid(low) into a product for numerical stability in the tails.
    log_likelihoods = (
        log_sigmoid(high) + log_sigmoid(-low) + np.log(-np.expm1(low - high))
    )
    interval_term = -np.exp(low - high) / np.expm1(low - high)
    d_high = -(sigmoid(-high) + interval_term) / len(grades)
    d_low = (sigmoid(low) + interval_term) / len(grades)
    d_thresholds = (
        np.bincount(grades + 1, d_high, len(bounds))
        + np.bincount(grades, d_low, len(bounds))
    )[1:-1]
    d_gaps = np.cumsum(d_thresholds[::-1])[::-1] * np.append(1, np.exp(gaps[1:]))
    return -log_likelihoods.mean(), -(d_high + d_low), d_gaps
