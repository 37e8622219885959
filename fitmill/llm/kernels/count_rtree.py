"""Join sets by Jaccard similarity through an R-tree of count vectors.

Tokens are hashed into groups, and a set becomes the point whose coordinates count its tokens in each group. Two sets
share at most the sum of their coordinates' minima. Taken against the upper corner of a node's box, the same sum bounds
the overlap with every set below that node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from fitmill.functions.arrays import mark_run_starts, concat_ranges
from fitmill.llm.kernels.arrays import is_tied, offsets_to_segment_ids
from fitmill.llm.kernels.texts import ShingleSets

LEAF_SIZE = 32
FAN_OUT = 4
MIN_GROUPS, MAX_GROUPS = 16, 512
QUERY_BATCH_SIZE = 128


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Whether sets of these sizes and this overlap reach the threshold; exact, for arrays and for columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


def count_vectors(sets: ShingleSets, n_groups: int) -> np.ndarray:
    """One row per set with the number of its tokens in each group."""
    cells = offsets_to_segment_ids(sets.offsets) * n_groups + (
        sets.hashes % n_groups
    ).view(np.int64)
    counts = np.bincount(cells, minlength=len(sets.sizes) * n_groups).reshape(
        -1, n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


@dataclass(frozen=True)
class Node:
    """A box around some points, with the range of their sets' sizes."""

    members: np.ndarray
    upper_corner: np.ndarray
    min_size: int
    max_size: int
    children: list["Node"]

    @classmethod
    def pack(cls, members: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> "Node":
        """Load a tree from the top, cutting each box into slabs of whole leaves across its widest dimension."""
        own_points = points[members]
        own_sizes = sizes[members]
        children = []
        if len(members) > LEAF_SIZE:
            widths = np.ptp(own_points, axis=0)
            coordinates = (
                own_sizes
                if np.ptp(own_sizes) > widths.max()
                else own_points[:, widths.argmax()]
            )
            members = members[np.argsort(coordinates, kind="stable")]
            slab = LEAF_SIZE * -(-len(members) // (LEAF_SIZE * FAN_OUT))
            children = [
                cls.pack(members[at : at + slab], points, sizes)
                for at in range(0, len(members), slab)
            ]
        return cls(
            members,
            own_points.max(axis=0),
            int(own_sizes.min()),
            int(own_sizes.max()),
            children,
        )


class SelfJoin:
    """Merges the `labels` of all pairs of similar, non-empty sets. Pairs that already share a label are skipped.

    If the sets' `families` are given, only pairs within a family count.
    """

    def __init__(
        self,
        sets: ShingleSets,
        threshold: Fraction,
        labels: np.ndarray,
        families: np.ndarray | None = None,
    ):
        self._sizes = sets.sizes
        self._threshold = threshold
        self._labels = labels.copy()
        self._families = np.zeros_like(labels) if families is None else families
        # A token that only one set has adds to no overlap, so leaving it out tightens every bound.
        by_hash = np.argsort(sets.hashes)
        is_first = mark_run_starts(sets.hashes[by_hash])
        is_shared = is_tied(is_first)
        numbers = np.empty(len(by_hash), np.int32)
        numbers[by_hash] = np.cumsum(is_first & is_shared, dtype=np.int32) * is_shared
        kept = np.flatnonzero(numbers)
        self._shared = ShingleSets(
            sets.hashes[kept], np.searchsorted(kept, sets.offsets)
        )
        self._tokens = numbers[kept]
        self._points = count_vectors(
            self._shared,
            int(np.clip(self._shared.sizes.mean() / 2, MIN_GROUPS, MAX_GROUPS)),
        )

    def merged_labels(self) -> np.ndarray:
        """Each set's smallest label among the sets that it reaches through similar pairs."""
        n_shared = self._shared.sizes
        hopeful = np.flatnonzero(
            is_similar(n_shared, self._sizes, n_shared, self._threshold)
        )
        if len(hopeful) > 1:
            holders = np.zeros(
                (self._tokens.max() + 1, min(LEAF_SIZE, len(hopeful))), bool
            )
            for leaf, queries in self._descend(
                Node.pack(hopeful, self._points, self._sizes), hopeful
            ):
                self._verify(leaf, self._survivors(leaf, queries), holders)
        return self._labels

    def _descend(
        self, node: Node, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each leaf's members with the queries that its box, and the labels by then, do not rule out."""
        labels = self._labels[node.members]
        if labels.min() == labels.max():
            queries = queries[self._labels[queries] != labels[0]]
        bounds = (
            np.minimum(self._points[queries], node.upper_corner)
            .sum(axis=1, dtype=np.int64)
            .clip(0, node.max_size)
        )
        queries = queries[
            is_similar(
                bounds,
                self._sizes[queries],
                bounds.clip(node.min_size),
                self._threshold,
            )
        ]
        if not len(queries):
            return
        if not node.children:
            yield node.members, queries
        for child in node.children:
            yield from self._descend(child, queries)
            # This child's members have now met all the others.
            queries = queries[~np.isin(queries, child.members)]

    def _survivors(self, leaf: np.ndarray, queries: np.ndarray) -> Iterator[int]:
        """The queries whose bound against some point of the leaf with another label reaches the threshold."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            some = queries[start : start + QUERY_BATCH_SIZE]
            minima = np.minimum(self._points[some, None], self._points[leaf])
            bounds = minima.sum(axis=2, dtype=np.uint32).astype(np.int64)
            possible = is_similar(
                bounds, self._sizes[some, None], self._sizes[leaf], self._threshold
            )
            yield from some[
                (possible & (self._labels[some, None] != self._labels[leaf])).any(
                    axis=1
                )
            ].tolist()

    def _verify(
        self, leaf: np.ndarray, queries: Iterator[int], holders: np.ndarray
    ) -> None:
        """Count true overlaps. `holders` is a cleared table of tokens by leaf members, and is left cleared."""
        offsets = self._shared.offsets
        labels = self._labels
        sizes = self._sizes
        counts = offsets[leaf + 1] - offsets[leaf]
        tokens = self._tokens[concat_ranges(offsets[leaf], counts)]
        holders[tokens, np.repeat(np.arange(len(leaf)), counts)] = True
        for query in queries:
            overlaps = holders[self._tokens[offsets[query] : offsets[query + 1]]].sum(
                axis=0
            )[: len(leaf)]
            partners = leaf[
                is_similar(overlaps, sizes[query], sizes[leaf], self._threshold)
            ]
            partners = partners[self._families[partners] == self._families[query]]
            smallest, *others = sorted({int(labels[query]), *labels[partners].tolist()})
            for label in others:
                labels[labels == label] = smallest
        holders[tokens] = False
