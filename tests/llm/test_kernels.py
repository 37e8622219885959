import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from fitmill.functions.arrays import lengths_to_offsets, mix_hash64
from fitmill.llm.kernels.arrays import merge_spans, stable_argsort, find_true_runs
from fitmill.llm.kernels.count_rtree import SelfJoin
from fitmill.llm.kernels.difference_cover import COVER, PERIOD, SuffixSorter
from fitmill.llm.kernels.fm_index import FmIndex
from fitmill.llm.kernels.optimise import minimise
from fitmill.llm.kernels.texts import ALPHANUMERIC, NON_WHITESPACE, ShingleSets, Words

TEXTS = st.lists(
    st.none() | st.text("abAB \n\x0b\x00\x1c.-9é😀", max_size=40), max_size=6
)
no_deadline = settings(deadline=None)


@no_deadline
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_stable_argsort_matches_builtin_sort(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_cover_the_same_positions(spans):
    covered = np.zeros(40, bool)
    for start, length in spans:
        covered[start : start + length] = True
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    assert np.array_equal(
        merge_spans(starts, starts + lengths), find_true_runs(covered)
    )


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (NON_WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@no_deadline
@given(texts=TEXTS)
def test_tokens_match_regex_and_hash_consistently(alphabet, pattern, texts):
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
    tokens = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected)) and tokens == sum(
        expected, []
    )
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@no_deadline
@given(
    st.lists(st.integers(0, 4), max_size=200),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_every_occurrence(text, phrases):
    padded = np.array(
        [phrase + [0] * (4 - len(phrase)) for phrase in phrases], np.int32
    ).reshape(-1, 4)
    actual = FmIndex(np.array([*text, 0], np.int32), 6).occurrences(padded)
    starts = range(len(text))
    expected = [
        (i, pos)
        for i, phrase in enumerate(phrases)
        for pos in starts
        if text[pos:][: len(phrase)] == phrase
    ]
    assert sorted(zip(*actual)) == expected


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@no_deadline
@given(
    st.lists(
        st.sampled_from([b"a", b"ab" * 20, b"\x00" * 25, b"\xff", b"abc" * 17]),
        min_size=1,
    ),
    st.data(),
)
def test_blocks_form_the_suffix_array(parts, data):
    text = b"".join(parts)
    depth = data.draw(st.sampled_from([8, 50, len(text)]))
    mask = np.arange(len(text)) % 5 != 3
    suffixes = np.concatenate(
        list(
            SuffixSorter(np.frombuffer(text, np.uint8), depth).blocks(
                mask, block_size=16
            )
        )
    )
    prefixes = [text[start : start + depth].ljust(depth, b"\x00") for start in suffixes]
    assert sorted(suffixes) == np.flatnonzero(mask).tolist() and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 5), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_rtree_join_matches_brute_force_connected_components(threshold):
    rng = np.random.default_rng(1)
    sets = [
        set(rng.choice(30, rng.integers(1, 27), replace=False) + 25 * rng.integers(3))
        for _ in range(400)
    ]
    labels = np.arange(len(sets))
    for i, j in combinations(range(len(sets)), 2):
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
            labels[np.isin(labels, labels[[i, j]])] = labels[[i, j]].min()
    hashes = np.concatenate(
        [np.sort(mix_hash64(np.array(list(tokens)))) for tokens in sets]
    )
    self_join = SelfJoin(
        ShingleSets(hashes, lengths_to_offsets(list(map(len, sets)))),
        threshold,
        np.arange(len(sets)),
    )
    assert self_join.merged_labels().tolist() == labels.tolist()


def test_minimise_solves_least_squares():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 12))
    targets = rng.normal(size=40)

    def objective(weights):
        residuals = matrix @ weights - targets
        return residuals @ residuals / 2, matrix.T @ residuals

    assert minimise(objective, np.zeros(12), 100) == pytest.approx(
        np.linalg.lstsq(matrix, targets)[0], abs=1e-6
    )
