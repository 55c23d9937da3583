"""Nearest-neighbour joins over points: DataFrames with a unique ``flow_id``, a ``label`` and ``inputs``.

Results have ``flow_id``, ``label``, ``neighbour_id``, ``neighbour_label``, ``distance`` (Euclidean)
and ``neighbour_rank``. Self-matches are excluded, and ties are broken by the lower id.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowguard.functions.numeric import SEED, draw, fingerprint_columns, uniform
from flowguard.operators import neighbour_tasks as in_task
from flowguard.operators.ranking import top_n_per_group
from flowguard.runtime import (
    broadcast_if_small,
    checkpoint,
    local_frame,
    materialize_lookup,
    run_with_metrics,
    ensure_min_partitions,
)

EXACT = 1.0
# Gives over 99% recall on flow data. A returned neighbour is at most twice as far away as the true one.
APPROXIMATE = 0.5

# Maximum number of points broadcast as queries, stored per cell, and routed to a cell per task.
# Each task indexes its cell, so large cells add little cost per point and leave fewer points near a boundary.
BROADCAST_POINTS = 50_000
CELL_POINTS = 32_768
SHARD_POINTS = 16_384

MOST_PIVOTS = 512
MOST_LEVELS = 32
_PAIRS = "flow_id bigint, label string, neighbour_id bigint, neighbour_label string, distance double"
_FOUND = "found array<struct<neighbour_id: bigint, neighbour_label: string, distance: double>>"


def find_exact_neighbours(points: DataFrame, k: int, query_filter: Column) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of the points matching ``query_filter``.

    Small query sets are broadcast, so each task finds its top candidates in a single scan
    without a shuffle. Larger sets fall back to :func:`find_nearest_neighbours`.
    """
    queries = points.filter(query_filter)
    num_queries = queries.count()
    if num_queries > BROADCAST_POINTS:
        return find_nearest_neighbours(points, k, query_filter)
    if not num_queries:
        return _top_k_neighbours(local_frame(points.sparkSession, [], _PAIRS), k)
    sc = points.sparkSession.sparkContext
    queries_bc = sc.broadcast(queries.toArrow())
    # Every task emits k pairs per query, so a few long tasks are cheaper than many short ones.
    candidates = ensure_min_partitions(points).coalesce(4 * sc.defaultParallelism)
    return _top_k_neighbours(
        candidates.mapInArrow(
            lambda batches: in_task.scan_partition(queries_bc.value, batches, k), _PAIRS
        ),
        k,
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    query_filter: Column | None = None,
    same_class: bool = False,
    reach: float = EXACT,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of all points, or of those matching ``query_filter``, at any scale.

    The space is recursively partitioned into cells around random pivots until no cell is oversized.
    Searching a point's own cell gives an upper bound on its search radius. Other cells within
    ``reach`` times that radius are then searched too; a ``reach`` of 1 gives exact results.
    """
    is_query = F.lit(True) if query_filter is None else query_filter
    root_cell = F.hex("label") if same_class else F.lit("")
    root_columns = {
        "cell": root_cell,
        "home": root_cell,
        "offset": F.lit(0.0),
        "radius": F.lit(float("inf")),
    }
    retained_points, duplicate_pairs = _split_excess_duplicates(
        points.withColumns(root_columns), k, is_query
    )
    cell_points, levels = _build_cells(retained_points, k)
    own_cell_results = _search_own_cell(cell_points, is_query, k, reach)
    own_cell_results = checkpoint(own_cell_results) if levels else own_cell_results
    pairs = own_cell_results.select("flow_id", "label", F.inline("found"))
    if levels:
        replicated_queries = _replicate_to_candidate_cells(
            cell_points.filter(is_query), own_cell_results, levels, k
        )
        pairs = pairs.union(
            _meet_in_cells(
                replicated_queries,
                cell_points,
                partial(in_task.search, k=k, reach=reach),
                _PAIRS,
            )
        )
    return _top_k_neighbours(pairs.unionByName(duplicate_pairs), k)


class _PartitionLevel(NamedTuple):
    """One level of the partition tree: the oversized cells, their count, and the pivots used to split them."""

    crowded: DataFrame
    size: int
    pivots: DataFrame


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(
        pairs, "neighbour_rank", ["flow_id"], ["distance", "neighbour_id"], k
    )


def _split_excess_duplicates(
    points: DataFrame, k: int, is_query: Column
) -> tuple[DataFrame, DataFrame]:
    """Cap identical points, which pivots cannot separate, at ``k + 1`` and pair the excess with the first ``k``."""
    fingerprint = fingerprint_columns(["cell", "inputs"])
    points = checkpoint(points.withColumns(fingerprint))
    hot_keys = materialize_lookup(
        points.groupBy(*fingerprint)
        .count()
        .filter(F.col("count") > k + 1)
        .drop("count")
    )
    duplicates, other_points = (
        points.join(hot_keys, list(fingerprint), how)
        for how in ("left_semi", "left_anti")
    )
    retained = checkpoint(
        top_n_per_group(duplicates, "copy_no", list(fingerprint), ["flow_id"], k + 1)
    )
    neighbour = F.struct(
        F.col("flow_id").alias("neighbour_id"), F.col("label").alias("neighbour_label")
    )
    groups = materialize_lookup(
        retained.groupBy(*fingerprint).agg(
            F.sort_array(F.collect_list(neighbour)).alias("kept")
        )
    )
    excess = (
        points.filter(is_query)
        .join(groups, list(fingerprint))
        .filter(F.col("flow_id") > F.get("kept", k).neighbour_id)
    )
    pairs = excess.select(
        "flow_id",
        "label",
        F.inline(F.slice("kept", 1, k)),
        F.lit(0.0).alias("distance"),
    )
    return (
        other_points.select(*in_task.CELL_POINT_COLUMNS).union(
            retained.select(*in_task.CELL_POINT_COLUMNS)
        ),
        pairs,
    )


def _build_cells(points: DataFrame, k: int) -> tuple[DataFrame, list[_PartitionLevel]]:
    """Return the points assigned to their leaf cells, and the levels of the partition tree."""
    leaf_dfs, levels = [], []
    _, oversized_cells, num_oversized = _compute_cell_stats(points)
    while num_oversized:
        if len(levels) == MOST_LEVELS:
            raise RuntimeError(
                f"After {MOST_LEVELS} cuts, a cell still has more than {CELL_POINTS:,} points."
            )
        level = _PartitionLevel(
            oversized_cells,
            num_oversized,
            checkpoint(_sample_pivots(points.join(oversized_cells, "cell"), k)),
        )
        leaf_df, points = _route_to_child_cells(
            points, level, partial(in_task.settle, k=k)
        )
        extents, oversized_cells, num_oversized = _compute_cell_stats(points)
        leaf_dfs.append(leaf_df)
        levels.append(
            level._replace(
                pivots=level.pivots.join(
                    extents.withColumnRenamed("cell", "child"), "child"
                )
            )
        )
    return reduce(DataFrame.unionByName, leaf_dfs, points), levels


def _compute_cell_stats(points: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return each cell's ``extent``, each oversized cell's point ``count``, and the number of oversized cells."""
    is_oversized = F.col("count") > CELL_POINTS
    cell_stats = points.groupBy("cell").agg(
        F.count("*").alias("count"), F.max("offset").alias("extent")
    )
    cell_stats, metrics = run_with_metrics(
        cell_stats, checkpoint, crowded=F.count_if(is_oversized)
    )
    oversized_cells = broadcast_if_small(
        cell_stats.filter(is_oversized).drop("extent"), metrics["crowded"]
    )
    return cell_stats.drop("count"), oversized_cells, metrics["crowded"]


def _search_own_cell(
    cell_points: DataFrame, is_query: Column, k: int, reach: float
) -> DataFrame:
    """Return each query point's in-cell neighbours (``found``) and its search ``radius`` for other cells."""
    schema = StructType(
        [
            *cell_points.select("flow_id", "label", "radius").schema,
            *StructType.fromDDL(_FOUND),
        ]
    )
    # In a same-class search, unlabelled points have a null cell.
    cells = (
        cell_points.dropna(subset="cell")
        .withColumn("wanted", is_query.eqNullSafe(True))
        .groupBy("cell")
    )
    return cells.applyInArrow(
        lambda cell: in_task.search_own_cell(cell, k, reach), schema
    )


def _replicate_to_candidate_cells(
    points: DataFrame, at_home: DataFrame, levels: list[_PartitionLevel], k: int
) -> DataFrame:
    """Return one row per point and candidate cell to search, excluding the point's own cell."""
    radii = at_home.groupBy("flow_id").agg(F.max("radius").alias("radius"))
    # Use a hash join to avoid sorting the wide rows.
    points = (
        points.drop("radius")
        .join(radii.hint("shuffle_hash"), "flow_id")
        .select(*in_task.CELL_POINT_COLUMNS)
    )
    routed = points.withColumn("cell", F.substring_index("cell", "/", 1))
    leaf_dfs = []
    for level in levels:
        leaf_df, routed = _route_to_child_cells(
            routed, level, partial(in_task.visit, k=k)
        )
        leaf_dfs.append(leaf_df)
    # Skip points whose root cell was never split, as they have no other cell to search.
    return reduce(DataFrame.unionByName, leaf_dfs[1:], routed).filter(
        F.col("cell") != F.col("home")
    )


def _sample_pivots(points: DataFrame, k: int) -> DataFrame:
    """Sample enough pivots per cell to target child cells well below the size limit, since their sizes vary widely."""
    num_pivots = F.greatest(
        F.least(F.ceil(F.col("count") * 4 / CELL_POINTS), F.lit(MOST_PIVOTS)),
        F.lit(k + 2),
    )
    sample_key = uniform(SEED, "pivot", "cell", "flow_id")
    sampled = top_n_per_group(
        points.filter(sample_key < 4 * num_pivots / F.col("count")),
        "pivot_no",
        ["cell"],
        [sample_key],
        MOST_PIVOTS,
    )
    child = F.concat_ws("/", "cell", "pivot_no").alias("child")
    return sampled.filter(F.col("pivot_no") <= num_pivots).select(
        "cell", child, "inputs"
    )


def _route_to_child_cells(
    points: DataFrame, level: _PartitionLevel, route_fn: Callable
) -> tuple[DataFrame, DataFrame]:
    """Return the points whose cell is not split at this level, and the rest routed to child cells by ``route_fn``."""
    points_to_route = points.join(level.crowded, "cell", "left_semi")
    if level.size == 1:
        routed = _route_with_broadcast(points_to_route, level.pivots, route_fn)
    else:
        routed = _meet_in_cells(points_to_route, level.pivots, route_fn, points.schema)
    return points.join(level.crowded, "cell", "left_anti"), checkpoint(routed)


def _route_with_broadcast(
    points: DataFrame, pivots: DataFrame, route_fn: Callable
) -> DataFrame:
    """Route the points of a single cell, broadcasting its small pivot table to avoid a shuffle."""
    pivots_bc = points.sparkSession.sparkContext.broadcast(pivots.toArrow())

    @F.arrow_udf(
        "array<struct<cell: string, home: string, offset: double, radius: double>>"
    )
    def assign_cells(batch: pa.Array) -> pa.Array:
        return in_task.route_points(batch, pivots_bc.value, route_fn)

    # Mark the UDF nondeterministic, or Spark evaluates it twice: to filter out empty lists and to explode the rest.
    assignments = assign_cells.asNondeterministic()(
        F.struct(*in_task.CELL_POINT_COLUMNS)
    )
    routed = points.withColumn("places", assignments).select(
        "flow_id", "label", "inputs", F.inline("places")
    )
    return routed.select(*in_task.CELL_POINT_COLUMNS)


def _meet_in_cells(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    cogroup_fn: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``cogroup_fn`` per cell, salting the probe side into bounded shards and replicating the small lookup side."""
    shard_counts = materialize_lookup(
        probe_df.groupBy("cell").agg(
            F.ceil(F.count("*") / SHARD_POINTS).alias("shards")
        )
    )
    shard_id = F.pmod(draw(SEED, "shard", "flow_id"), F.col("shards"))
    probe_df = probe_df.join(shard_counts, "cell").withColumn("shard", shard_id)
    lookup_df = lookup_df.join(shard_counts, "cell").withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
    lookup_df = lookup_df.select(
        *(F.col(name).alias(name) for name in lookup_df.columns)
    )
    cogrouped = probe_df.groupBy("cell", "shard").cogroup(
        lookup_df.groupBy("cell", "shard")
    )
    return cogrouped.applyInArrow(
        lambda left, right: (
            cogroup_fn(left, right) if len(left) and len(right) else pa.table({})
        ),
        schema,
    )
