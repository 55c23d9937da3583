"""Distributed connected components using randomised star contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.numeric import draw
from flowguard.llm.execution import stored, materialise_lookup
from flowguard.runtime import run_with_metrics

# Maximum number of edges to process in a single task.
EDGES_PER_TASK = 100_000


def find_component_roots(
    edges_df: DataFrame, task_links: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its component's ``root``. Root nodes are omitted.

    Each node gets a deterministic coin flip, and tails nodes merge into a heads neighbour. Each round removes at
    least a quarter of the nodes in expectation, for any graph, and rounds repeat until the edges fit in one task.
    """
    canonical_df = edges_df.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    edges_df, metrics = run_with_metrics(
        canonical_df.filter("left != right").distinct(), stored
    )
    if metrics["rows"] <= task_links:
        return materialise_lookup(
            edges_df.groupBy().applyInArrow(
                _find_roots_locally, "node bigint, root bigint"
            )
        )[0]

    def is_heads(node_col: str) -> Column:
        return draw(level, "coin", node_col) < 0

    symmetric_df = edges_df.union(edges_df.select("right", "left")).toDF("node", "root")
    contractions_df = (
        symmetric_df.filter(~is_heads("node") & is_heads("root"))
        .groupBy("node")
        .agg(F.min("root").alias("root"))
    )
    parents_df, _ = materialise_lookup(contractions_df)
    roots_df = find_component_roots(
        relabel(relabel(edges_df, "left", parents_df), "right", parents_df),
        task_links,
        level + 1,
    )
    return materialise_lookup(
        relabel(parents_df, "root", roots_df).unionByName(roots_df)
    )[0]


def relabel(df: DataFrame, node_col: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots, leaving unmatched nodes unchanged."""
    joined_df = df.join(roots_df.toDF(node_col, "_root"), node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def _find_roots_locally(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])
