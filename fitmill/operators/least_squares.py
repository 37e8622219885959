"""Per-block computation for one step of alternating least squares (ALS).

Users and items are hash-partitioned into blocks. Each feedback entry stays in one block for the whole fit: normally
the user's block, or the item's block if the user is a hot key. A key's normal equations are additive, so blocks on the
other side send pre-aggregated partial sums. The block that owns the key adds its local sums, solves, and sends back
the factor vector. Even for a hot key, the owning block therefore receives only one message from each other block.

Partial sums are much larger than vectors, and a rare item seldom has two entries in the same block to aggregate. Its
entries are therefore mirrored: they are stored in both blocks, which exchange only vectors for them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitmill.functions.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    find_runs,
    mix_hash64,
)
from fitmill.functions.batches import to_list_array, to_matrix
from fitmill.functions.sampling import SEED

# `ids` holds packed 64-bit ids, and `numbers` holds the same number of doubles for each id.
MESSAGE_SCHEMA = "kind int, block int, sender int, ids binary, numbers binary"
RESULT_SCHEMA = "kind int, id bigint, n_rows bigint, factors array<double>"
VALUES_PER_MESSAGE = 32_768
SUM_COLUMNS = ("n_rows", "n_preferred", "weight", "target")
KEYS_PER_SOLVE = 4096
ENTRIES_PER_SUM = 8192
SUMS_IN_MEMORY = 1_000_000
# Fraction of a matrix's trace added to its diagonal, since the penalty is lost to rounding next to very large values.
DAMPING = 1e-14


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Each iteration solves for the item factors and then the user factors.

    Attributes:
        regularisation: The L2 penalty on a factor vector, per rating or per preferred entry.
        implicit: Whether a value v means preference 1 if positive, else 0, with confidence 1 + |v| (Hu, Koren and
            Volinsky, 2008). Pairs without feedback then have preference 0 with confidence 1.
    """

    regularisation: float = 0.1
    rank: int = 10
    iterations: int = 5
    implicit: bool = False
    seed: int = SEED

    def __post_init__(self):
        if not 0 <= self.regularisation < np.inf or min(self.rank, self.iterations) < 1:
            raise ValueError(
                "The regularisation must not be negative, and rank and iterations must be positive"
            )


class MessageKind(IntEnum):
    """The type of payload in a message's `numbers` column."""

    EQUATIONS = 0
    VECTOR = 1
    BACKGROUND = 2
    ITEM_RESULT = 3
    USER_RESULT = 4


def solve_normal_equations(
    equations: np.ndarray, settings: AlsSettings, gramian: np.ndarray | float = 0.0
) -> np.ndarray:
    """Solve for one vector per row of (row count, preferred count, targets, upper triangle of the outer products).

    `gramian` is added to every triangle. A key whose sums have overflowed gets zeros, so vectors are always finite.
    """
    rank = settings.rank
    vectors = np.empty((len(equations), settings.rank))
    packed_idx, (i, j) = np.empty((rank, rank), int), np.triu_indices(rank)
    packed_idx[i, j] = packed_idx[j, i] = np.arange(len(i))
    for start in range(0, len(equations), KEYS_PER_SOLVE):
        batch = equations[start : start + KEYS_PER_SOLVE]
        batch = np.where(np.isfinite(batch.sum(axis=1, keepdims=True)), batch, 0)
        triangles = batch[:, 2 + rank :] + gramian
        traces = triangles[:, packed_idx.diagonal()].sum(axis=1)
        penalties = (
            settings.regularisation * np.maximum(batch[:, 1], 1)
            + DAMPING * traces
            + np.finfo(float).tiny
        )
        triangles[:, packed_idx.diagonal()] += penalties[:, None]
        vectors[start : start + len(batch)] = np.linalg.solve(
            triangles[:, packed_idx], batch[:, 2 : 2 + rank, None]
        )[..., 0]
    return np.where(
        np.isfinite(np.square(vectors).sum(axis=1, keepdims=True)), vectors, 0
    )


@dataclass(frozen=True)
class AlsStep:
    """Updates the factor vectors of one side, either users or items.

    Attributes:
        is_start: Whether to initialise the vectors pseudo-randomly, from only the id and seed, instead of solving.
        result: The message kind, if any, used to emit each key's row count and vector.
    """

    settings: AlsSettings
    n_blocks: int
    is_start: bool = False
    result: MessageKind | None = None

    @property
    def schema(self) -> str:
        """The output schema of `run`: messages, or one row per user and per item for the final step."""
        return (
            RESULT_SCHEMA if self.result == MessageKind.USER_RESULT else MESSAGE_SCHEMA
        )

    def run(self, block: int, entries: pa.Table, inbox: pa.Table) -> pa.Table:
        """Compute a block's outgoing messages from its incoming messages and its `entries`.

        `entries` has the columns `own`, `other`, `other_block`, `is_mirrored` and those in `SUM_COLUMNS`.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            requesters, requested_ids = _senders_and_ids(inbox, MessageKind.EQUATIONS)
            ids, inverse = np.unique_inverse(
                np.append(entries["own"].to_numpy(), requested_ids)
            )
            key_idx, requested_idx = np.split(inverse, [len(entries)])
            n_rows, vectors = (
                (None, self._draw(ids))
                if self.is_start
                else self._solve(entries, inbox, ids, key_idx)
            )

            outbox = [inbox.filter(inbox["kind"].to_numpy() == MessageKind.ITEM_RESULT)]
            if self.result:
                outbox.append(
                    _pack_messages(
                        self.result,
                        block,
                        block,
                        ids,
                        np.column_stack([n_rows, vectors]),
                    )
                )
            if self.result == MessageKind.USER_RESULT:
                return _to_result_table(outbox, self.settings.rank)

            is_mirrored = entries["is_mirrored"].to_numpy()
            receivers = np.append(
                requesters, entries["other_block"].to_numpy()[is_mirrored]
            )
            routes = np.sort(
                receivers * len(ids) + np.append(requested_idx, key_idx[is_mirrored])
            )
            receivers, send_idx = np.divmod(routes[mark_run_starts(routes)], len(ids))
            outbox.append(
                _pack_messages(
                    MessageKind.VECTOR,
                    receivers,
                    block,
                    ids[send_idx],
                    vectors[send_idx],
                )
            )
            outbox.append(
                self._partial_equations(
                    block, entries.filter(~is_mirrored), vectors, key_idx[~is_mirrored]
                )
            )
            outbox.append(self._background(block, vectors))
        return pa.concat_tables(
            [messages.cast(outbox[-1].schema) for messages in outbox]
        )

    def solve_alone(
        self, entries: pa.Table, key: str
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Solve locally, without exchanging messages, and return the ids, row counts and vectors.

        `entries` must contain every entry for each key, with the other side's vector in the `factors` column.
        """
        ids, key_idx = np.unique_inverse(entries[key].to_numpy())
        return ids, *self._solve_keys(
            entries,
            key_idx,
            len(ids),
            to_matrix(entries["factors"]),
            np.arange(len(entries)),
        )

    @property
    def _n_products(self) -> int:
        return self.settings.rank * (self.settings.rank + 1) // 2

    @property
    def _n_sums(self) -> int:
        return 2 + self.settings.rank + self._n_products

    def _draw(self, ids: np.ndarray) -> np.ndarray:
        factor_seeds = mix_hash64(
            np.arange(self.settings.rank) + (self.settings.seed << 16)
        )
        return (
            mix_hash64(mix_hash64(ids)[:, None] + factor_seeds)
            / 2.0**64
            / self.settings.rank**0.5
        )

    def _solve(
        self, entries: pa.Table, inbox: pa.Table, ids: np.ndarray, key_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row counts and updated vectors for the sorted `ids`. `key_idx` is each entry's index into `ids`."""
        fixed_vectors, vector_idx = self._fixed_vectors(entries, inbox)
        remote_sums = [
            (np.searchsorted(ids, key_ids), sums)
            for _, key_ids, sums in _unpack_messages(inbox, MessageKind.EQUATIONS)
        ]
        gramian = sum(
            products[0]
            for _, _, products in _unpack_messages(inbox, MessageKind.BACKGROUND)
        )
        return self._solve_keys(
            entries, key_idx, len(ids), fixed_vectors, vector_idx, remote_sums, gramian
        )

    def _solve_keys(
        self,
        entries: pa.Table,
        key_idx: np.ndarray,
        n_keys: int,
        fixed_vectors: np.ndarray,
        vector_idx: np.ndarray,
        remote_sums: Sequence[tuple[np.ndarray, np.ndarray]] = (),
        gramian: np.ndarray | float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate and solve keys in batches. `remote_sums` holds key indices and partial sums from other blocks."""
        n_rows = np.empty(n_keys)
        vectors = np.empty((n_keys, self.settings.rank))
        batch_size = max(1, SUMS_IN_MEMORY // self._n_sums)
        for start in range(0, n_keys, batch_size):
            end = min(start + batch_size, n_keys)
            mask = (start <= key_idx) & (key_idx < end)
            batch = entries.select(SUM_COLUMNS).filter(mask)
            sums = self._sum_equations(
                batch,
                key_idx[mask] - start,
                end - start,
                fixed_vectors,
                vector_idx[mask],
            )
            for remote_idx, partial_sums in remote_sums:
                in_batch = (start <= remote_idx) & (remote_idx < end)
                sums[remote_idx[in_batch] - start] += partial_sums[in_batch]
            n_rows[start:end], vectors[start:end] = sums[:, 0], solve_normal_equations(
                sums, self.settings, gramian
            )
        return n_rows, vectors

    def _fixed_vectors(
        self, entries: pa.Table, inbox: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors received from the other side, and each entry's index into them."""
        _, ids = _senders_and_ids(inbox, MessageKind.VECTOR)
        vectors = [
            np.empty((0, self.settings.rank)),
            *(values for _, _, values in _unpack_messages(inbox, MessageKind.VECTOR)),
        ]
        return (
            np.concatenate(vectors),
            pc.index_in(entries["other"], pa.array(ids)).to_numpy(),
        )

    def _sum_equations(
        self,
        entries: pa.Table,
        key_idx: np.ndarray,
        n_keys: int,
        vectors: np.ndarray,
        vector_idx: np.ndarray,
    ) -> np.ndarray:
        """Sum the normal equations per key, given each entry's key index and its index into the fixed `vectors`."""
        n_rows, n_preferred, weight, target = (
            entries[name].to_numpy() for name in SUM_COLUMNS
        )
        rank = self.settings.rank
        sums = np.zeros((n_keys, self._n_sums))
        sums[:, 0], sums[:, 1] = np.bincount(key_idx, n_rows, n_keys), np.bincount(
            key_idx, n_preferred, n_keys
        )
        triu_idx = np.ravel_multi_index(np.triu_indices(rank), (rank, rank))
        for batch_keys, entry_idx in _batch_by_key_frequency(key_idx, n_keys):
            fixed_vectors = vectors.take(vector_idx.take(entry_idx), axis=0)
            targets = (target.take(entry_idx)[:, None] @ fixed_vectors)[:, 0]
            products = (
                np.einsum(
                    "ke,kef->kef", weight.take(entry_idx), fixed_vectors
                ).transpose(0, 2, 1)
                @ fixed_vectors
            )
            sums[batch_keys, 2:] += np.hstack(
                [targets, products.reshape(len(batch_keys), -1).take(triu_idx, axis=1)]
            )
        return sums

    def _partial_equations(
        self, block: int, entries: pa.Table, vectors: np.ndarray, key_idx: np.ndarray
    ) -> pa.Table:
        ids, other_idx = np.unique_inverse(entries["other"].to_numpy())
        blocks = np.empty(len(ids), np.int32)
        blocks[other_idx] = entries["other_block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        sums = self._sum_equations(
            entries, np.argsort(order)[other_idx], len(ids), vectors, key_idx
        )
        return _pack_messages(
            MessageKind.EQUATIONS, blocks[order], block, ids[order], sums
        )

    def _background(self, block: int, vectors: np.ndarray) -> pa.Table:
        """Build messages that send this block's Gramian to every block, for implicit feedback only.

        With implicit feedback, every vector contributes to every key on the other side, even for unobserved pairs.
        """
        blocks = np.arange(self.n_blocks if self.settings.implicit else 0)
        gramian = (vectors.T @ vectors)[np.triu_indices(self.settings.rank)]
        return _pack_messages(
            MessageKind.BACKGROUND,
            blocks,
            block,
            blocks,
            np.tile(gramian, (len(blocks), 1)),
        )


def _batch_by_key_frequency(
    keys: np.ndarray, n_keys: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of at most `ENTRIES_PER_SUM` entries: equally frequent keys, each with a row of entry indices."""
    # Packing each key and its index into one integer and sorting is faster than a stable `argsort`.
    by_key = np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    counts = np.bincount(keys, minlength=n_keys)
    key_offsets = lengths_to_offsets(counts)
    by_count = np.argsort(counts, kind="stable")
    for start, length in zip(
        *find_runs(mark_run_starts(counts[by_count])), strict=True
    ):
        run_keys, count = by_count[start : start + length], counts[by_count[start]]
        for entry_start in range(0, count, ENTRIES_PER_SUM):
            entry_offsets = np.arange(
                entry_start, min(count, entry_start + ENTRIES_PER_SUM)
            )
            batch_size = ENTRIES_PER_SUM // len(entry_offsets)
            for batch_keys in (
                run_keys[i : i + batch_size] for i in range(0, length, batch_size)
            ):
                yield batch_keys, by_key[key_offsets[batch_keys, None] + entry_offsets]


def _unpack_messages(
    messages: pa.Table | pa.RecordBatch, kind: MessageKind
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the sender, ids and value matrix of each message of the given kind, as zero-copy views.

    Messages are sorted by sender so that floating-point sums do not depend on arrival order.
    """
    senders = messages["sender"].to_numpy()
    row_idx = np.flatnonzero(messages["kind"].to_numpy() == kind)
    packed_ids = messages["ids"]
    packed_values = messages["numbers"]
    for row in row_idx[np.argsort(senders[row_idx], kind="stable")]:
        ids = np.frombuffer(packed_ids[row].as_buffer(), np.int64)
        yield senders[row], ids, np.frombuffer(packed_values[row].as_buffer()).reshape(
            len(ids), -1
        )


def _senders_and_ids(inbox: pa.Table, kind: MessageKind) -> np.ndarray:
    """Return a two-row array of senders and ids, with one column per id in the messages of the given kind."""
    pairs = (
        [np.full(len(ids), sender), ids]
        for sender, ids, _ in _unpack_messages(inbox, kind)
    )
    return np.hstack([np.empty((2, 0), np.int64), *pairs])


def _to_result_table(outbox: Sequence[pa.Table], rank: int) -> pa.Table:
    """Unpack the row counts and vectors from result messages into a table with `RESULT_SCHEMA`."""

    def build_table(kind: MessageKind, ids: np.ndarray, values: np.ndarray) -> pa.Table:
        kinds = np.full(len(ids), kind, np.int32)
        n_rows = values[:, 0].astype(np.int64)
        return pa.table(
            {
                "kind": kinds,
                "id": ids,
                "n_rows": n_rows,
                "factors": to_list_array(values[:, 1:]),
            }
        )

    tables = [
        build_table(
            MessageKind.USER_RESULT, np.empty(0, np.int64), np.empty((0, 1 + rank))
        )
    ]
    for messages, kind in product(
        outbox, (MessageKind.ITEM_RESULT, MessageKind.USER_RESULT)
    ):
        tables += [
            build_table(kind, ids, values)
            for _, ids, values in _unpack_messages(messages, kind)
        ]
    return pa.concat_tables(tables)


def _pack_messages(
    kind: MessageKind,
    blocks: np.ndarray | int,
    sender: int,
    ids: np.ndarray,
    values: np.ndarray,
) -> pa.Table:
    """Pack consecutive ids with the same destination block into messages of up to `VALUES_PER_MESSAGE` values."""
    blocks = np.full(len(ids), blocks, np.int32)
    is_message_start = mark_run_starts(blocks)
    is_message_start[:: max(1, VALUES_PER_MESSAGE // values.shape[1])] = True
    starts = np.flatnonzero(is_message_start)

    def to_binary_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.append(starts, len(matrix)) * matrix.itemsize * matrix.shape[1]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    headers = {"kind": kind, "block": blocks[starts], "sender": sender}
    headers = {
        name: np.full(len(starts), value, np.int32) for name, value in headers.items()
    }
    return pa.table(
        {
            **headers,
            "ids": to_binary_array(ids[:, None]),
            "numbers": to_binary_array(values),
        }
    )
