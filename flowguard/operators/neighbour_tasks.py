"""Task-level Arrow functions for :mod:`flowguard.operators.neighbours`, each processing a bounded batch of points."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowguard.functions.distances import (
    distance_error_bound,
    top_k_per_query,
    find_nearest_pairs,
    squared_distances,
)
from flowguard.functions.vectors import to_matrix

# Columns carried by a point during cell routing. ``offset`` is an upper bound on the distance to the pivot of its
# ``home`` cell, and ``radius`` is its neighbour search radius.
CELL_POINT_COLUMNS = ("cell", "home", "flow_id", "label", "inputs", "offset", "radius")

_LARGE_DISTANCE = 1e150


def settle(points: pa.Table, pivots: pa.Table, k: int) -> pa.Table:
    """Assign each point to the cell of its nearest pivot."""
    pivots = pivots.sort_by("child")
    vectors, _, sq_dists, radius = _compute_pivot_distances(points, pivots, k)
    min_sq_dist = sq_dists.min(axis=1)
    offset = np.sqrt(np.abs(min_sq_dist) + distance_error_bound(vectors, min_sq_dist))
    cell = pivots["child"].take(sq_dists.argmin(axis=1))
    return _build_cell_point_table(
        points, cell=cell, home=cell, offset=offset, radius=radius
    )


def visit(points: pa.Table, pivots: pa.Table, k: int) -> pa.Table:
    """Replicate each point to every cell, other than its home cell, that may contain a point within its radius.

    Cells are pruned by their ``extent`` around the pivot and by their boundary with the point's nearest
    cell. The distance to that boundary is (difference of squared distances) / (2 * distance between pivots).
    """
    pivots = pivots.sort_by("child")
    vectors, centres, sq_dists, radius = _compute_pivot_distances(points, pivots, k)
    min_sq_dist = sq_dists.min(axis=1)
    capped_radius = np.minimum(radius, _LARGE_DISTANCE)
    sq_lower_bounds = (
        sq_dists
        - 8 * distance_error_bound(vectors, min_sq_dist + capped_radius**2)[:, None]
    )
    spacing = np.array(
        [np.linalg.norm(centres - centre, axis=1) for centre in centres]
    )[sq_dists.argmin(axis=1)]
    boundary_in_range = (
        sq_lower_bounds - min_sq_dist[:, None] <= 2 * spacing * capped_radius[:, None]
    )
    extent_in_range = (
        sq_lower_bounds <= (pivots["extent"].to_numpy() + capped_radius[:, None]) ** 2
    )
    point_idx, pivot_idx = np.nonzero(boundary_in_range & extent_in_range)
    is_other_cell = (
        pivot_idx
        != pc.index_in(points["home"], pivots["child"])
        .fill_null(-1)
        .to_numpy()[point_idx]
    )
    point_idx = point_idx[is_other_cell]
    pivot_idx = pivot_idx[is_other_cell]
    return _build_cell_point_table(
        points.take(point_idx),
        cell=pivots["child"].take(pivot_idx),
        radius=radius[point_idx],
    )


def search_own_cell(cell_points: pa.Table, k: int, reach: float) -> pa.Table:
    """Return each ``wanted`` point's in-cell neighbours, capping its radius at ``reach`` times the k-th distance."""
    queries = (
        cell_points
        if pc.all(cell_points["wanted"]).as_py()
        else cell_points.filter(cell_points["wanted"])
    )
    if not len(queries):
        return pa.table({})
    radius = queries["radius"].to_numpy()
    pairs = _find_neighbour_pairs(queries, cell_points, k, radius)
    query_idx = pairs["query"].to_numpy()
    distances = pairs["distance"].to_numpy()
    return pa.table(
        {
            "flow_id": queries["flow_id"],
            "label": queries["label"],
            "radius": np.minimum(
                radius, reach * _kth_distance(query_idx, distances, len(queries), k)
            ),
            "found": _nest_by_owner(
                pairs.select(["neighbour_id", "neighbour_label", "distance"]),
                query_idx,
                len(queries),
            ),
        }
    )


def route_points(
    points: pa.StructArray, pivots: pa.Table, route_fn: Callable
) -> pa.Array:
    """Return the list of cell assignments that ``route_fn`` produces for each point."""
    table = pa.Table.from_struct_array(points)
    routed = route_fn(
        _build_cell_point_table(table, flow_id=np.arange(len(table))), pivots
    )
    return _nest_by_owner(
        routed.select(["cell", "home", "offset", "radius"]),
        routed["flow_id"].to_numpy(),
        len(table),
    )


def search(visitors: pa.Table, cell_points: pa.Table, k: int, reach: float) -> pa.Table:
    """Find neighbours in one cell for the query points in ``visitors``, using the full radius before ``reach`` scaling."""
    return _find_neighbour_pairs(
        visitors, cell_points, k, visitors["radius"].to_numpy() / reach
    ).drop_columns("query")


def scan_partition(
    queries: pa.Table, batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` pairs in a partition. Radii from earlier batches let most queries skip later ones."""
    top_pairs = []
    radius = np.full(len(queries), np.inf)
    for batch in filter(len, batches):
        pairs = pa.concat_tables(
            [*top_pairs, _find_neighbour_pairs(queries, batch, k, radius)]
        )
        query_idx, distances, neighbour_ids = (
            pairs[name].to_numpy() for name in ("query", "distance", "neighbour_id")
        )
        top_idx = top_k_per_query(query_idx, distances, neighbour_ids, k)
        top_pairs = [pairs.take(top_idx)]
        radius = _kth_distance(query_idx[top_idx], distances[top_idx], len(queries), k)
    for pairs in top_pairs:
        yield from pairs.drop_columns("query").to_batches()


def _compute_pivot_distances(
    points: pa.Table, pivots: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return points and pivots centred on the first pivot, their squared distances, and each point's radius."""
    centres = to_matrix(pivots["inputs"])
    vectors = to_matrix(points["inputs"]) - centres[0]
    centres = centres - centres[0]
    sq_dists = squared_distances(vectors, centres)
    radius = points["radius"].to_numpy()
    if len(centres) > k:
        # Pivots are also data points, so they bound the radius even for a point that is alone in its cell.
        sq_upper_bound = np.partition(sq_dists, k, axis=1)[:, k]
        radius = np.minimum(
            radius,
            np.sqrt(
                np.abs(sq_upper_bound) + distance_error_bound(vectors, sq_upper_bound)
            ),
        )
    return vectors, centres, sq_dists, radius


def _find_neighbour_pairs(
    queries: pa.Table, points: pa.Table | pa.RecordBatch, k: int, radius: np.ndarray
) -> pa.Table:
    tables = [queries] if points is queries else [queries, points]
    vectors_and_ids = [
        (to_matrix(table["inputs"]), table["flow_id"].to_numpy()) for table in tables
    ]
    query_idx, point_idx, distances = find_nearest_pairs(
        *vectors_and_ids[0], *vectors_and_ids[-1], k, radius
    )
    return pa.table(
        {
            "flow_id": queries["flow_id"].take(query_idx),
            "label": queries["label"].take(query_idx),
            "neighbour_id": points["flow_id"].take(point_idx),
            "neighbour_label": points["label"].take(point_idx),
            "distance": distances,
            "query": query_idx,
        }
    )


def _kth_distance(
    query_idx: np.ndarray, distances: np.ndarray, num_queries: int, k: int
) -> np.ndarray:
    """Return each query's ``k``-th distance from sorted pairs, or infinity if it has fewer than ``k`` pairs."""
    counts = np.bincount(query_idx, minlength=num_queries)
    radius = np.full(num_queries, np.inf)
    radius[counts == k] = distances[np.cumsum(counts)[counts == k] - 1]
    return radius


def _nest_by_owner(rows: pa.Table, owner_idx: np.ndarray, num_owners: int) -> pa.Array:
    """Group rows into one list of structs per owner index. Rows must be sorted by ``owner_idx``."""
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in rows.columns], rows.column_names
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(owner_idx, np.arange(num_owners + 1)).astype(np.int32), structs
    )


def _build_cell_point_table(points: pa.Table, **overrides) -> pa.Table:
    return pa.table(
        {name: overrides.get(name, points[name]) for name in CELL_POINT_COLUMNS}
    )
