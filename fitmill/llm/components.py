"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.operators.groups import with_group_aggregates
from fitmill.runtime import store, task_count

EDGES_PER_FILE = 5_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest id in its component. Roots are omitted.

    Each iteration points every node at its smallest neighbor's smallest neighbor and rewires its other edges,
    halving path lengths (Liu and Tarjan, 2019). High-degree nodes are salted, and each iteration is materialized.
    """
    src_col, dst_col = edges.columns
    links = store(
        edges.select(*_orient_edge(F.col(src_col), F.col(dst_col))).filter(
            "node != target"
        )
    )
    n_links = n_changed = links.count()
    while n_changed:
        links = store(
            _propagate_min_labels(links).coalesce(task_count(n_links, EDGES_PER_FILE))
        )
        n_links, n_changed = links.agg(F.count("*"), F.count_if("moved")).first()
    return links.select("node", F.col("target").alias("root"))


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")]


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "node", "target", F.explode(F.array("node", "target")).alias("end")
    )
    # A node with no smaller neighbor appears only as a target, so it becomes its own parent.
    endpoints = with_group_aggregates(
        endpoints, ["end"], ["node", "target"], parent=(F.min, "target")
    )
    parents = endpoints.groupBy("node", "target").agg(
        *(
            F.min(F.when(F.col("end") == F.col(end), F.col("parent"))).alias(
                f"of_{end}"
            )
            for end in ("node", "target")
        )
    )
    is_parent_edge = F.col("of_node") == F.col("target")
    new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("of_node"))
    is_changed = ~is_parent_edge | (F.col("of_target") != F.col("target"))
    return (
        parents.select(
            *_orient_edge(new_src, F.col("of_target")), is_changed.alias("moved")
        )
        .filter("node != target")
        .groupBy("node", "target")
        .agg(F.bool_or("moved").alias("moved"))
    )
