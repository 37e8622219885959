"""Approximate top-k search that scores only a prefix of each cone's candidate list.

Exact search uses a worst-case bound, in which a query deviates from its cone's axis directly towards a candidate.
That case is rare, so the angle can be scaled down to terminate the search earlier. The scale factor is calibrated
against exact results computed for a set of probe queries.
"""

import numpy as np
from pyspark.sql import DataFrame, functions as F

from fitmill.frames import create_small_df
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.matching import MatchIndex
from fitmill.runtime import MIN_TASKS

N_LEVELS = 8


def approximate_matches(
    queries: KeyedTable, candidates: KeyedTable, k: int, target_recall: float
) -> DataFrame:
    """Run `MatchIndex.search` at the lowest `caution` level that reaches `target_recall` on the probe queries."""
    index = MatchIndex(candidates, queries)
    probes = create_small_df(
        queries.table.sparkSession,
        enumerate(index.probes),
        "probe int, factors array<double>",
    )
    trials = probes.repartition(MIN_TASKS, "probe").withColumn(
        "level", F.explode(F.lit(list(range(N_LEVELS + 1))))
    )
    trials = trials.withColumn(
        "trial", F.col("probe") * (N_LEVELS + 1) + F.col("level")
    )
    matches = index.search(trials, "trial", k, caution=F.col("level") / N_LEVELS)

    # The last level is exact, so its lowest score is the cutoff for a true top-k match at the other levels.
    level_scores = F.collect_list(F.struct("level", "score")).alias("entries")
    score_cutoff = F.min(F.when(F.col("level") == N_LEVELS, F.col("score"))).alias(
        "to_reach"
    )
    scores = (
        matches.groupBy("probe")
        .agg(level_scores, score_cutoff)
        .select("to_reach", F.inline("entries"))
    )
    recalls = dict(
        scores.groupBy("level")
        .agg(F.avg((F.col("score") >= F.col("to_reach")).cast("double")))
        .collect()
    )
    level = np.min(
        [level for level, recall in recalls.items() if recall >= target_recall],
        initial=N_LEVELS,
    )
    return index.search(
        queries.table.select(queries.key, "factors"),
        queries.key,
        k,
        caution=float(level / N_LEVELS),
    )
