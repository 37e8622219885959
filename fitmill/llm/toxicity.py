"""Score toxicity with two class-conditional bigram models, using interpolated Kneser-Ney smoothing.

A text's `evidence` is its mean per-word log-likelihood ratio between the toxic and ordinary models. Logistic
calibration, fitted on held-out examples, converts the evidence to a probability.

Toxic examples are scarce, so two independently trained models would differ mostly by noise. An n-gram therefore keeps
its per-class count only if it is discriminative (`is_telling`): significantly more frequent in toxic documents. Other
n-grams use pooled counts and cancel in the ratio, so harmless boilerplate cannot outweigh an insult. A rare word backs
off to its stem if the stem is discriminative, and otherwise to the `RARE` symbol. Both models finally back off to the
pooled continuation counts.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitmill import filesystem
from fitmill.functions.arrays import mark_run_starts, find_sorted_indices, find_runs
from fitmill.functions.sampling import random_fold
from fitmill.llm.columns import BATCH_BYTES, make_text_udf, with_struct_fields
from fitmill.llm.examples import N_FOLDS, get_labelled_examples
from fitmill.llm.kernels.arrays import offsets_to_segment_ids, stable_argsort
from fitmill.llm.kernels.optimise import log_sigmoid, minimise, sigmoid
from fitmill.llm.kernels.texts import ALPHANUMERIC, Words, iter_row_slices
from fitmill.runtime import store

DISCOUNT = 0.75
STEM_BYTES = 6
# An n-gram is discriminative if it is at least this many times as frequent in toxic documents, and the Bayesian
# information criterion justifies the extra parameter of a per-class count.
MIN_RATE_RATIO = 3
# Initial value and prior for the calibration slope. The fitted slope stays near it when there are few examples.
PRIOR_SLOPE = 30.0
CALIBRATION_STEPS = 100
# The model is broadcast, so fitting fails if it needs more words or bigrams than this.
MAX_MODEL_ENTRIES = 4_000_000

RARE, START, N_RESERVED = 0, 1, 2
ORDINARY, TOXIC = 0, 1
_COUNT_COLUMNS = ("n_ordinary", "n_toxic", "ordinary_docs", "toxic_docs")
# Weights are summed as fixed-point integers so that the result does not depend on row order.
_FIXED_POINT_SCALE = 2**16


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and replace non-ASCII punctuation and whitespace with plain spaces."""
    return F.regexp_replace(F.lower(text), r"[^\x00-\x7F\p{L}\p{N}\p{M}\p{So}]", " ")


def _hash_words_and_stems(words: Words) -> list[np.ndarray]:
    return [words.hashes().view(np.int64), ~words.hashes(STEM_BYTES).view(np.int64)]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted word and stem hashes with their symbol IDs. Only symbols below `n_contexts` are used as contexts."""

    hashes: np.ndarray
    symbols: np.ndarray
    n_contexts: int

    @property
    def shape(self) -> tuple[int, int]:
        """The number of contexts and the number of symbols."""
        return self.n_contexts, len(self.symbols) + N_RESERVED

    def bigrams(self, words: Words) -> np.ndarray:
        """Return each word's bigram ID, a flat index into the context-by-symbol matrix."""
        word_hashes, stem_hashes = _hash_words_and_stems(words)
        indices = find_sorted_indices(self.hashes, word_hashes)
        indices[indices < 0] = find_sorted_indices(
            self.hashes, stem_hashes[indices < 0]
        )
        symbols = np.append(self.symbols, RARE)[indices]
        contexts = np.roll(np.where(symbols < self.n_contexts, symbols, RARE), 1)
        contexts[words.offsets[:-1][words.counts > 0]] = START
        return contexts * self.shape[1] + symbols


@dataclass(frozen=True)
class BigramModels:
    """P(symbol | context) = kept[bigram] + freed[context] * unigrams[symbol], in arrays with one row per class.

    Attributes:
        cells: Sorted IDs of the observed bigrams.
        kept: Discounted probability of each observed bigram. Implicitly zero for unseen bigrams.
        freed: Backoff weight of each context.
    """

    cells: np.ndarray
    kept: np.ndarray
    freed: np.ndarray
    unigrams: np.ndarray

    def probabilities(self, bigram_ids: np.ndarray) -> np.ndarray:
        """Return the probability of each bigram under both classes."""
        (contexts, symbols), indices = np.divmod(
            bigram_ids, self.unigrams.shape[1]
        ), find_sorted_indices(self.cells, bigram_ids)
        probabilities = self.freed[:, contexts] * self.unigrams[:, symbols]
        probabilities[:, indices >= 0] += self.kept[:, indices[indices >= 0]]
        return probabilities

    def log_ratios(self, bigram_ids: np.ndarray) -> np.ndarray:
        """Return the toxic-to-ordinary log-likelihood ratio of each bigram."""
        encoded = pa.array(bigram_ids).dictionary_encode()
        probabilities = self.probabilities(encoded.dictionary.to_numpy())
        return np.log(probabilities[TOXIC] / probabilities[ORDINARY])[
            encoded.indices.to_numpy()
        ]


def fit_kneser_ney(
    shape: tuple[int, int],
    bigram_ids: np.ndarray,
    counts: np.ndarray,
    is_discriminative: np.ndarray,
) -> BigramModels:
    """Fit a Kneser-Ney model per class from the `counts` of the sorted `bigram_ids`.

    Discriminative bigrams use the class's own count, scaled up to the pooled size. All others use the pooled count.
    """
    (n_contexts, n_symbols), pooled_counts = shape, counts.sum(axis=0)
    contexts, symbols = np.divmod(bigram_ids, n_symbols)
    pooled_continuations = (
        np.bincount(symbols, pooled_counts.clip(0, 1), n_symbols) + 1.0
    )
    models = []
    for class_counts in counts:
        effective_counts = np.where(is_discriminative, class_counts, pooled_counts)
        scales = np.where(
            is_discriminative, (pooled_counts.sum() + 1) / (class_counts.sum() + 1), 1
        )
        continuations = np.bincount(
            symbols, scales * effective_counts.clip(0, 1), n_symbols
        )
        discounted_probs, backoff_weight = _discount(
            continuations, 1, np.zeros(n_symbols, np.int64), 1
        )
        unigrams = (
            discounted_probs
            + backoff_weight * pooled_continuations / pooled_continuations.sum()
        )
        models.append(
            (*_discount(effective_counts, scales, contexts, n_contexts), unigrams)
        )
    return BigramModels(bigram_ids, *map(np.stack, zip(*models, strict=True)))


def _discount(
    counts: np.ndarray, scales: np.ndarray | int, contexts: np.ndarray, n_contexts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply absolute discounting and return the discounted probabilities and each context's backoff weight."""
    totals = np.maximum(np.bincount(contexts, scales * counts, n_contexts), 1)
    discounted_probs = scales * np.maximum(counts - DISCOUNT, 0) / totals[contexts]
    return discounted_probs, 1.0 - np.bincount(contexts, discounted_probs, n_contexts)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the logistic calibration that converts their evidence to a probability."""

    vocabulary: Vocabulary
    models: BigramModels
    slope: float = PRIOR_SLOPE
    intercept: float = 0.0
    base_rate: float = 0.5

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `evidence` and `score`, the probability that the text is toxic.

        Each row is scored independently on its full text. A text with no words gets null evidence and the base rate.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (vars(self.vocabulary), vars(self.models))
        )
        slope = self.slope
        intercept = self.intercept
        base_rate = self.base_rate

        def score_batch(texts: pa.Array) -> dict:
            (vocabulary, models), words = broadcast_model.value, Words.of(
                texts, ALPHANUMERIC
            )
            log_ratios = BigramModels(**models).log_ratios(
                Vocabulary(**vocabulary).bigrams(words)
            )
            evidence = np.bincount(
                offsets_to_segment_ids(words.offsets), log_ratios, len(texts)
            ) / np.maximum(words.counts, 1)
            scores = np.where(
                words.counts > 0, sigmoid(slope * evidence + intercept), base_rate
            )
            return {
                "evidence": pa.array(evidence, mask=words.counts == 0),
                "score": scores,
            }

        return with_struct_fields(
            docs,
            make_text_udf(score_batch, "evidence double, score double")(
                normalise_text("text")
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        calibration = {
            "slope": self.slope,
            "intercept": self.intercept,
            "base_rate": self.base_rate,
        }
        fields = vars(self.vocabulary) | vars(self.models) | calibration
        filesystem.write_json(
            spark,
            path,
            {name: np.asarray(value).tolist() for name, value in fields.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        fields = filesystem.read_json(spark, path)
        hashes, symbols = (
            np.array(fields.pop(name), np.int64) for name in ("hashes", "symbols")
        )
        tables = [np.array(fields.pop(name)) for name in ("kept", "freed", "unigrams")]
        models = BigramModels(np.array(fields.pop("cells"), np.int64), *tables)
        return cls(
            Vocabulary(hashes, symbols, fields.pop("n_contexts")), models, **fields
        )


@dataclass(frozen=True)
class KneserNeyClassifier:
    """Estimator for `ToxicityModel`. Counting is distributed, and only model-sized tables are collected.

    Every discriminative word and stem gets a symbol, so the model's size depends on the training data.

    Attributes:
        max_examples: Maximum number of labelled training documents. Larger inputs are randomly sampled.
        n_contexts: Number of most frequent words to use as distinct contexts.
        example_weight: Maximum weight of an example, in words. Longer examples are counted in full but down-weighted,
            so that a few huge mislabelled documents cannot dominate the counts.
    """

    max_examples: int = 500_000
    n_contexts: int = 256
    example_weight: int = 2000

    def fit(self, docs: DataFrame, labels: DataFrame, label_col: str) -> ToxicityModel:
        """Train on the documents labelled in `labels`, matched by `doc_id`. A non-zero `label_col` means toxic.

        Examples are deduplicated. If a class is empty, nothing is discriminative and all texts get the same evidence.
        """
        examples = get_labelled_examples(docs, labels, label_col, self.max_examples)
        deduplicated = examples.select(
            normalise_text("text").alias("text"),
            (F.col("label") != 0).alias("is_toxic"),
        ).distinct()
        examples = store(
            deduplicated.withColumn("calibrates", random_fold(["text"], N_FOLDS) == 0)
        )
        uncalibrated_model = ToxicityModel(
            *self._fit_models(examples.filter("NOT calibrates"))
        )
        holdout = (
            uncalibrated_model.transform(examples.filter("calibrates"))
            .select("evidence", "is_toxic")
            .dropna()
            .toArrow()
        )
        holdout = holdout.sort_by(
            [("evidence", "ascending"), ("is_toxic", "ascending")]
        )
        n_toxic, n_examples = examples.agg(F.count_if("is_toxic"), F.count("*")).first()
        # Pseudocounts (one toxic, two ordinary) keep the rate above 0, and below 0.5 when there are no examples.
        base_rate = (n_toxic + 1) / (n_examples + 3)
        calibration = _calibrate(
            holdout["evidence"].to_numpy(), holdout["is_toxic"].to_numpy(), base_rate
        )
        return ToxicityModel(*self._fit_models(examples), *calibration, base_rate)

    def _fit_models(self, examples: DataFrame) -> tuple[Vocabulary, BigramModels]:
        vocabulary, discriminative_symbols = self._choose_vocabulary(examples)
        bigrams = _aggregate_class_counts(
            examples, lambda words: [vocabulary.bigrams(words)], self.example_weight
        )
        bigram_ids, *counts, is_discriminative = _collect_model_arrays(
            bigrams.select("unit", "n_ordinary", "n_toxic", "is_telling")
        )
        is_discriminative = is_discriminative | np.isin(
            bigram_ids % vocabulary.shape[1], discriminative_symbols
        )
        return vocabulary, fit_kneser_ney(
            vocabulary.shape, bigram_ids, np.stack(counts), is_discriminative
        )

    def _choose_vocabulary(self, examples: DataFrame) -> tuple[Vocabulary, np.ndarray]:
        """Return a vocabulary of frequent words, then discriminative words and stems, plus the latter's symbols."""
        term_counts = _aggregate_class_counts(
            examples, _hash_words_and_stems, self.example_weight
        )
        frequent = term_counts.filter("family = 0").orderBy(
            F.desc(F.col("ordinary_docs") + F.col("toxic_docs")), "unit"
        )
        (frequent,) = _collect_model_arrays(
            frequent.select("unit").limit(self.n_contexts)
        )
        (discriminative,) = _collect_model_arrays(
            term_counts.filter("is_telling").select("unit")
        )
        hashes, indices = np.unique(
            np.append(frequent, np.setdiff1d(discriminative, frequent)),
            return_index=True,
        )
        vocabulary = Vocabulary(
            hashes, indices + N_RESERVED, len(frequent) + N_RESERVED
        )
        return (
            vocabulary,
            vocabulary.symbols[find_sorted_indices(hashes, discriminative)],
        )


def _collect_model_arrays(entries: DataFrame) -> list[np.ndarray]:
    """Collect model entries as one array per column, sorted by `unit`. Raise if they exceed `MAX_MODEL_ENTRIES`."""
    table = entries.limit(MAX_MODEL_ENTRIES + 1).toArrow()
    if len(table) > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"The model needs more than {MAX_MODEL_ENTRIES} entries; use fewer examples or contexts"
        )
    return [column.to_numpy() for column in table.sort_by("unit").columns]


def _aggregate_class_counts(
    examples: DataFrame,
    extract_units: Callable[[Words], list[np.ndarray]],
    example_weight: int,
) -> DataFrame:
    """Compute weighted term and document frequencies per class and `unit`, flagging discriminative units `is_telling`.

    `extract_units` returns one array per family of units (words, stems or bigrams), each with one unit per word.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in iter_row_slices(batch["text"], BATCH_BYTES // 2)
            ):
                words = Words.of(chunk["text"], ALPHANUMERIC)
                row_ids = offsets_to_segment_ids(words.offsets)
                classes = chunk["is_toxic"].to_numpy(zero_copy_only=False)[row_ids]
                weights = (
                    _FIXED_POINT_SCALE
                    * example_weight
                    // np.maximum(words.counts, example_weight)
                )
                for family, units in enumerate(extract_units(words)):
                    yield _count_units(family, units, row_ids, classes, weights.clip(1))

    schema = ", ".join(f"{name} bigint" for name in ("family", "unit", *_COUNT_COLUMNS))
    counts = (
        examples.select("text", "is_toxic")
        .mapInArrow(count_partition, schema)
        .groupBy("family", "unit")
    )
    counts = store(
        counts.agg(
            *((F.sum(name) / _FIXED_POINT_SCALE).alias(name) for name in _COUNT_COLUMNS)
        )
    )

    observed = [F.col("ordinary_docs"), F.col("toxic_docs")]
    totals = [total or 0 for total in counts.agg(*map(F.sum, observed)).first()]
    if not all(totals):
        return counts.withColumns(
            {"g_statistic": F.lit(0.0), "is_telling": F.lit(False)}
        )
    rates = [count / total for count, total in zip(observed, totals, strict=True)]
    pooled_rate = (observed[ORDINARY] + observed[TOXIC]) / sum(totals)
    terms = [
        F.coalesce(count * F.log(rate / pooled_rate), F.lit(0.0))
        for count, rate in zip(observed, rates, strict=True)
    ]
    g_statistic = 2 * (terms[ORDINARY] + terms[TOXIC])
    is_discriminative = (g_statistic >= math.log(sum(totals))) & (
        rates[TOXIC] >= MIN_RATE_RATIO * rates[ORDINARY]
    )
    return counts.withColumns(
        {"g_statistic": g_statistic, "is_telling": is_discriminative}
    )


def _count_units(
    family: int,
    units: np.ndarray,
    row_ids: np.ndarray,
    classes: np.ndarray,
    row_weights: np.ndarray,
) -> pa.RecordBatch:
    encoded = pa.array(units).dictionary_encode()
    bin_ids, n_units = 2 * encoded.indices.to_numpy() + classes, len(encoded.dictionary)
    order = stable_argsort(bin_ids)
    starts, term_freqs = find_runs(mark_run_starts(bin_ids[order], row_ids[order]))
    bin_ids, weighted_freqs = (
        bin_ids[order[starts]],
        term_freqs * row_weights[row_ids[order[starts]]],
    )
    tables = [
        np.bincount(bin_ids, weights, 2 * n_units).reshape(-1, 2).T
        for weights in (weighted_freqs, weighted_freqs.clip(0, _FIXED_POINT_SCALE))
    ]
    columns = [
        np.full(n_units, family),
        encoded.dictionary,
        *np.vstack(tables).astype(np.int64),
    ]
    return pa.record_batch(columns, ["family", "unit", *_COUNT_COLUMNS])


def _calibrate(
    evidence: np.ndarray, is_toxic: np.ndarray, base_rate: float
) -> tuple[float, float]:
    """Fit the logistic slope and intercept. A normal prior keeps them finite when the classes are separable."""
    prior = np.log([PRIOR_SLOPE, base_rate / (1 - base_rate)])
    signs = np.where(is_toxic, 1, -1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        scaled = np.exp(params[0]) * evidence
        margins = signs * (scaled + params[1])
        errors = -signs * sigmoid(-margins)
        loss = np.square(params - prior).sum() / 2 - log_sigmoid(margins).sum()
        return loss, params - prior + [errors @ scaled, errors.sum()]

    log_slope, intercept = minimise(objective, prior, CALIBRATION_STEPS)
    return float(np.exp(log_slope)), float(intercept)
