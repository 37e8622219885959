"""Factorise explicit or implicit feedback into user and item factors by alternating least squares (ALS).

Spark's `ALS` solves the same equations, but requires 32-bit ids, uses single precision and holds all feedback for a
user or item in one task. This solver has none of those limits and is used regardless of data size.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitmill import filesystem
from fitmill.frames import create_small_df, union_with_label
from fitmill.functions.batches import to_list_array, to_matrix
from fitmill.functions.vectors import dot
from fitmill.operators.least_squares import (
    SUM_COLUMNS,
    MESSAGE_SCHEMA,
    AlsSettings,
    MessageKind,
    AlsStep,
    solve_normal_equations,
)
from fitmill.operators.lookups import KeyedTable, find_skewed_keys
from fitmill.runtime import (
    PersistFn,
    cached_as_planned,
    run_concurrently,
    cleanup_shuffle_files,
    materialize,
    freeze_plan,
    store,
    task_count,
    temporary_checkpoint,
)
from fitmill.sources.versions import VersionStore

ROWS_PER_BLOCK = 500_000
# Block size, in factor values, when every row includes its item's factor vector.
VALUES_PER_BLOCK = 2_000_000
ITERATIONS_PER_CHECKPOINT = 5
# Shuffled messages stay on disk until the next checkpoint, so checkpoint early after processing this many rows.
ROWS_PER_CHECKPOINT = 10_000_000
# Up to this many entries per block, an item's partial sums would be larger than its users' factor vectors.
MIRRORED_ROWS_PER_BLOCK = 4


@dataclass(frozen=True)
class FactorModel:
    """The `factors` of every user and item seen in training. A user-item pair's score is their dot product."""

    users: KeyedTable
    items: KeyedTable

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's score as `prediction`, which is null if the user or the item is unknown."""
        return score_with_each([self], pairs).select(
            *pairs.columns, F.col("predictions")[0].alias("prediction")
        )

    def vectors(self) -> DataFrame:
        """Union user and item factors as `side` (the id column's name without `_id`), `id`, `n_rows` and `factors`."""
        sides = {
            side.key.removesuffix("_id"): side.table
            for side in (self.users, self.items)
        }
        return union_with_label("side", sides).withColumnRenamed(self.users.key, "id")

    def save(self, path: str) -> None:
        """Write the factors as the Parquet tables `users` and `items` in a new directory."""
        shapes = {}
        for name, side in {"users": self.users, "items": self.items}.items():
            side.table.write.parquet(f"{path}/{name}")
            shapes[name] = {"key": side.key, "size": side.size, "width": side.width}
        filesystem.write_json(
            self.users.table.sparkSession, f"{path}/shapes.json", shapes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a saved model, or the latest version published at `path`."""
        path = VersionStore(spark, path).latest() or path
        sides = {}
        for name, shape in filesystem.read_json(spark, f"{path}/shapes.json").items():
            table = spark.read.schema(_vector_schema(shape["key"])).parquet(
                f"{path}/{name}"
            )
            sides[name] = KeyedTable(table=table, **shape)
        return cls(**sides)


def score_with_each(models: Sequence[FactorModel], pairs: DataFrame) -> DataFrame:
    """Add `predictions`, an array with one score per model, which is null if the user or the item is unknown.

    All models must have the same rank, users and items.
    """
    users = _concat_factors([model.users for model in models])
    items = _concat_factors([model.items for model in models])
    joined_df = items.attach(
        users.attach(pairs, "factors", "_of_user", "left"),
        "factors",
        "_of_item",
        "left",
    )
    rank = models[0].users.width
    scores = F.array(
        *(
            dot("_of_user", "_of_item", rank, offset)
            for offset in range(0, users.width, rank)
        )
    )
    has_factors = F.col("_of_user").isNotNull() & F.col("_of_item").isNotNull()
    return joined_df.select(
        *pairs.columns, F.when(has_factors, scores).alias("predictions")
    )


def _concat_factors(sides: Sequence[KeyedTable]) -> KeyedTable:
    """Concatenate each key's factor vectors, so that the much larger table of pairs is joined only once."""
    table = sides[0].table
    for side in sides[1:]:
        next_df = side.table.select(side.key, F.col("factors").alias("more"))
        table = (
            table.join(next_df, side.key)
            .withColumn("factors", F.concat("factors", "more"))
            .drop("more")
        )
    return replace(sides[0], table=table, width=sum(side.width for side in sides))


@dataclass(frozen=True)
class FeedbackColumns:
    """The column names of a feedback table: 64-bit user and item ids and a numeric value, all non-null."""

    user: str
    item: str
    value: str

    def fit(self, rows: DataFrame, settings: AlsSettings) -> FactorModel:
        """Fit a factor vector for every user and item in `rows`. Duplicate rows count as separate observations."""
        return self.fit_each(rows, [settings])[0]

    def fit_each(
        self, rows: DataFrame, grid: Sequence[AlsSettings]
    ) -> list[FactorModel]:
        """Fit one model per grid point. After one shuffle of the rows, only factors and partial sums are shuffled."""
        return self._fit_each(rows, grid, _durable_checkpoint)

    def predict_each(
        self, rows: DataFrame, grid: Sequence[AlsSettings], pairs: DataFrame
    ) -> DataFrame:
        """Fit one model per grid point on `rows`, persist `pairs` with their `predictions`, then release the models."""
        with ExitStack() as stack:
            models = self._fit_each(
                rows,
                grid,
                lambda factors: stack.enter_context(temporary_checkpoint(factors)),
            )
            return store(score_with_each(models, pairs))

    def _fit_each(
        self, rows: DataFrame, grid: Sequence[AlsSettings], keep: PersistFn
    ) -> list[FactorModel]:
        if len({settings.implicit for settings in grid}) != 1:
            raise ValueError("The settings must all be explicit or all be implicit")
        # Truncate the input's lineage, because it is embedded in every step's query plan.
        entries = self._entries(
            store(rows.select(self.user, self.item, self.value)), grid[0].implicit
        )
        n_rows = entries.count()
        n_blocks = task_count(n_rows, ROWS_PER_BLOCK)
        interval = max(
            1, min(ITERATIONS_PER_CHECKPOINT, ROWS_PER_CHECKPOINT // max(n_rows, 1))
        )
        user_blocks, item_blocks = self._deal_out(entries, n_blocks)
        with cached_as_planned(user_blocks), cached_as_planned(item_blocks):
            run_concurrently(
                rows.sparkSession,
                lambda blocks: blocks.count(),
                [user_blocks, item_blocks],
            )
            run_als = partial(
                self._alternate, user_blocks, item_blocks, n_blocks, interval, keep
            )
            return run_concurrently(rows.sparkSession, run_als, grid)

    def fit_users(
        self, rows: DataFrame, items: KeyedTable, regularisation: float
    ) -> DataFrame:
        """Return each user's `n_rows` and optimal `factors`, holding the item factors fixed.

        Ratings are shuffled because they are much narrower than their normal equations. Only the ratings of skewed
        users are pre-aggregated.
        """
        settings = AlsSettings(regularisation, items.width)
        user = self.user
        entries = self._entries(store(rows.select(user, self.item, self.value)), False)
        n_blocks = task_count(entries.count(), VALUES_PER_BLOCK // items.width)
        skewed_users = find_skewed_keys(entries, user)

        def partition_by_block(df: DataFrame) -> DataFrame:
            return df.withColumn(
                "_block", F.pmod(F.hash(user), n_blocks)
            ).repartitionById(n_blocks, "_block")

        def solve_block(ratings: pa.Table) -> pa.Table:
            ids, n_rows, factors = AlsStep(settings, n_blocks).solve_alone(
                ratings, user
            )
            return pa.table(
                {
                    user: ids,
                    "n_rows": n_rows.astype(int),
                    "factors": to_list_array(factors),
                }
            )

        unskewed_df = entries.join(F.broadcast(skewed_users), user, "left_anti")
        if items.is_small:
            ratings_df = items.attach(
                partition_by_block(unskewed_df).sortWithinPartitions("_block"),
                "factors",
            )
        else:
            ratings_df = partition_by_block(items.attach(unskewed_df, "factors"))
        factors_df = ratings_df.groupBy("_block").applyInArrow(
            solve_block, _vector_schema(user)
        )
        if skewed_users.isEmpty():
            return factors_df
        skewed_df = items.attach(
            entries.join(F.broadcast(skewed_users), user, "left_semi"), "factors"
        )
        return factors_df.union(self._solve_from_sums(skewed_df, settings))

    def _solve_from_sums(
        self, ratings_df: DataFrame, settings: AlsSettings
    ) -> DataFrame:
        """Solve for user factors from entries joined with item `factors`, using map-side partial aggregation."""
        user = self.user
        factors = [f"factors[{i}]" for i in range(settings.rank)]
        terms = ["n_rows", "n_preferred", *(f"target * {factor}" for factor in factors)]
        terms += [
            f"{left} * {right}"
            for i, left in enumerate(factors)
            for right in factors[i:]
        ]
        sums = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")

        def solve_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                equations = to_matrix(batch["sums"])
                vectors = to_list_array(solve_normal_equations(equations, settings))
                yield pa.record_batch(
                    {
                        user: batch[user],
                        "n_rows": equations[:, 0].astype(int),
                        "factors": vectors,
                    }
                )

        return (
            ratings_df.groupBy(user)
            .agg(sums.alias("sums"))
            .mapInArrow(solve_batches, _vector_schema(user))
        )

    def _entries(self, rows: DataFrame, implicit: bool) -> DataFrame:
        """Return each row's ids and `SUM_COLUMNS`, its contribution to the user and item normal equations."""
        value = F.col(self.value).cast("double")
        one = F.lit(1.0)
        preference = (value > 0).cast("double")
        terms = (
            (one, preference, F.abs(value), preference * (1 + value))
            if implicit
            else (one, one, one, value)
        )
        ids = (F.col(name).cast("bigint") for name in (self.user, self.item))
        return rows.select(*ids, *terms).toDF(self.user, self.item, *SUM_COLUMNS)

    def _deal_out(
        self, entries: DataFrame, n_blocks: int
    ) -> tuple[DataFrame, DataFrame]:
        """Partition the entries into user blocks and item blocks.

        Skewed users' entries go only to item blocks. All other entries go to user blocks, and those of rare items are
        also replicated to item blocks.
        """

        def get_block_id(key: str) -> Column:
            return F.pmod(F.hash(key), n_blocks)

        def partition_by_block(df: DataFrame, key: str, other_key: str) -> DataFrame:
            blocks_df = df.select(
                get_block_id(key),
                key,
                other_key,
                get_block_id(other_key),
                "_is_mirrored",
                *SUM_COLUMNS,
            )
            blocks_df = blocks_df.toDF(
                "block", "own", "other", "other_block", "is_mirrored", *SUM_COLUMNS
            )
            return blocks_df.repartitionById(n_blocks, "block").sortWithinPartitions(
                "block"
            )

        skewed_users = F.broadcast(find_skewed_keys(entries, self.user))
        pairs = entries.join(skewed_users, self.user, "left_semi").groupBy(
            self.user, self.item
        )
        skewed_df = pairs.agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            F.lit(False).alias("_is_mirrored"),
        )

        # The threshold grows with the number of entries, so there are always few enough common items to broadcast.
        is_common = F.count("*") > min(
            MIRRORED_ROWS_PER_BLOCK * n_blocks, ROWS_PER_BLOCK // 4
        )
        common_items = materialize(
            entries.groupBy(self.item)
            .agg(is_common.alias("_is_common"))
            .filter("_is_common")
        )
        unskewed_df = entries.join(skewed_users, self.user, "left_anti").join(
            F.broadcast(common_items), self.item, "left"
        )
        unskewed_df = unskewed_df.withColumn(
            "_is_mirrored", F.isnull("_is_common")
        ).drop("_is_common")
        return (
            partition_by_block(unskewed_df, self.user, self.item),
            partition_by_block(
                skewed_df.unionByName(unskewed_df.filter("_is_mirrored")),
                self.item,
                self.user,
            ),
        )

    def _alternate(
        self,
        user_blocks: DataFrame,
        item_blocks: DataFrame,
        n_blocks: int,
        interval: int,
        keep: PersistFn,
        settings: AlsSettings,
    ) -> FactorModel:
        """Run ALS, checkpointing every `interval` iterations to free the disk space used by earlier messages."""
        # The first step ignores this placeholder. Cogrouping with an empty DataFrame would reshuffle the entries.
        messages = create_small_df(
            user_blocks.sparkSession,
            [(MessageKind.BACKGROUND.value, 0, 0, b"", b"")],
            MESSAGE_SCHEMA,
        )
        with ExitStack() as checkpoint_stack:
            for iteration in range(settings.iterations + 1):
                is_last = iteration == settings.iterations
                step = AlsStep(settings, n_blocks, is_start=iteration == 0)
                messages = _run(
                    replace(step, result=MessageKind.ITEM_RESULT if is_last else None),
                    item_blocks,
                    messages,
                )
                if iteration and iteration % interval == 0 and not is_last:
                    with checkpoint_stack.pop_all():
                        messages = checkpoint_stack.enter_context(
                            temporary_checkpoint(freeze_plan(messages))
                        )
                messages = _run(
                    replace(step, result=MessageKind.USER_RESULT if is_last else None),
                    user_blocks,
                    messages,
                )
            results = keep(freeze_plan(messages))
        sizes = dict(results.groupBy("kind").count().collect())

        def extract_factors(key: str, kind: MessageKind) -> KeyedTable:
            factors_df = results.filter(F.col("kind") == kind.value).drop("kind")
            return KeyedTable(
                key,
                factors_df.toDF(key, "n_rows", "factors"),
                sizes.get(kind, 0),
                settings.rank,
            )

        return FactorModel(
            extract_factors(self.user, MessageKind.USER_RESULT),
            extract_factors(self.item, MessageKind.ITEM_RESULT),
        )


def _durable_checkpoint(rows: DataFrame) -> DataFrame:
    materialized_df = materialize(rows)
    cleanup_shuffle_files(rows)
    return materialized_df


def _run(step: AlsStep, entries: DataFrame, messages: DataFrame) -> DataFrame:
    blocks = entries.groupBy("block").cogroup(
        messages.repartitionById(step.n_blocks, "block").groupBy("block")
    )
    return blocks.applyInArrow(
        lambda key, left, right: step.run(key[0].as_py(), left, right), step.schema
    )


def _vector_schema(key: str) -> str:
    return f"`{key}` bigint, n_rows bigint, factors array<double>"
