"""Euclidean distances between two blocks of points, for use inside tasks.

Matrix products find candidates quickly, but they lose digits on long-tailed features. They are
therefore only trusted up to a rounding allowance, and reported distances are computed directly.
"""

from collections.abc import Iterator

import numpy as np

_ROUNDING = 1e-13
_CHUNK_QUERIES = 256

# Points are packed into boxes of at most this many, along this many of their main axes.
_BOX_POINTS = 512
_BOX_AXES = 16


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All pairwise squared distances, each right within :func:`allowance`."""
    return _left_factor(points) @ _right_factor(others).T


def distance_error_bound(
    points: np.ndarray, squared_distance: np.ndarray
) -> np.ndarray:
    """How far :func:`squared_distances` may be off for each of ``points`` at about this distance."""
    return _ROUNDING * (_squared_norms(points) + np.abs(squared_distance))


def find_nearest_pairs(
    queries: np.ndarray,
    query_ids: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
    radius: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, point row and distance for each query's ``k`` nearest other points; lower ids win ties.

    Pairs come by query and then by rank. Points beyond a query's ``radius`` may be left out.
    """
    rows = _limit_duplicate_points(points, point_ids, k + 1)
    axes = _principal_axes(points[rows[:: -(-len(rows) // _BOX_POINTS)]])
    places = axes @ points.T
    query_places = axes @ queries.T
    boxes = list(_partition_points(places, rows, query_places, np.arange(len(queries))))
    best = _TopKPairs(queries, query_ids, points, point_ids, k, radius)

    # A query's own box gives it a tight radius, which rules out most of the other boxes unseen.
    for members, own in boxes:
        best.compare(own, members)
    rounding = distance_error_bound(queries, np.zeros(len(queries)))
    for members, own in boxes:
        low = places[:, members].min(axis=1, keepdims=True)
        high = places[:, members].max(axis=1, keepdims=True)
        gaps = query_places - np.minimum(np.maximum(query_places, low), high)
        is_near = _squared_norms(gaps.T) <= best.radius**2 * (1 + _ROUNDING) + rounding
        is_near[own] = False
        best.compare(np.flatnonzero(is_near), members)
    query, rank = np.nonzero(best.point >= 0)
    return query, best.point[query, rank], best.distance[query, rank]


def top_k_per_query(
    query: np.ndarray, distance: np.ndarray, point_id: np.ndarray, k: int
) -> np.ndarray:
    """Positions of each query's ``k`` best pairs, ordered by query, distance and id."""
    order = np.lexsort((point_id, distance, query))
    return order[_rank_in_run(query[order]) < k]


class _TopKPairs:
    """Each query's ``k`` nearest points so far, by rank, and the ``radius`` within which a better one must lie."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        points: np.ndarray,
        point_ids: np.ndarray,
        k: int,
        radius: np.ndarray,
    ) -> None:
        self._queries = queries
        self._query_ids = query_ids
        self._points = points
        self._point_ids = point_ids
        self._k = k
        self.point = np.full((len(queries), k), -1)
        self.distance = np.full((len(queries), k), np.inf)
        self.radius = radius.copy()

    def compare(self, query_rows: np.ndarray, point_rows: np.ndarray) -> None:
        centre = self._points[point_rows[len(point_rows) // 2]]
        factors = _right_factor(self._points[point_rows] - centre).T
        for start in range(0, len(query_rows), _CHUNK_QUERIES):
            chunk = query_rows[start : start + _CHUNK_QUERIES]
            centred = self._queries[chunk] - centre
            limit = self.radius[chunk] ** 2
            squares = _left_factor(centred) @ factors
            # Candidates are the points that may be among the nearest k + 1, since one of those is the query itself.
            near = squares.min(axis=1) <= limit + distance_error_bound(centred, limit)
            squares = squares[near]
            last = min(self._k, len(point_rows) - 1)
            bound = np.minimum(
                np.partition(squares, last, axis=1)[:, last], limit[near]
            )
            close = np.flatnonzero(
                squares
                <= (bound + 2 * distance_error_bound(centred[near], bound))[:, None]
            )
            query, point = np.divmod(close, len(point_rows))
            query = chunk[near][query]
            point = point_rows[point]
            is_other = self._query_ids[query] != self._point_ids[point]
            self._offer(query[is_other], point[is_other])

    def _offer(self, query: np.ndarray, point: np.ndarray) -> None:
        distance = np.sqrt(
            np.square(self._queries[query] - self._points[point]).sum(axis=1)
        )
        touched = np.unique(query)
        row, rank = np.nonzero(self.point[touched] >= 0)
        held = (touched[row], rank)
        query = np.append(held[0], query)
        point = np.append(self.point[held], point)
        distance = np.append(self.distance[held], distance)
        kept = top_k_per_query(query, distance, self._point_ids[point], self._k)
        slots = (query[kept], _rank_in_run(query[kept]))
        self.point[slots], self.distance[slots] = point[kept], distance[kept]
        self.radius[touched] = np.minimum(
            self.radius[touched], self.distance[touched, -1]
        )


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """Perpendicular unit axes along which the sample spreads most. Others would find the same pairs, but later."""
    offsets = sample - np.median(sample, axis=0)
    directions = offsets / np.abs(offsets).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return (
        np.linalg.eigh(np.nan_to_num(directions.T @ directions))[1]
        .T[-_BOX_AXES:]
        .copy()
    )


def _partition_points(
    places: np.ndarray, members: np.ndarray, query_places: np.ndarray, own: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Halve the points along their widest axis until few are left; gives each box's points and queries."""
    if len(members) <= _BOX_POINTS:
        yield members, own
        return
    axis = places[:, members].var(axis=1).argmax()
    half = len(members) // 2
    members = members[np.argpartition(places[axis, members], half)]
    is_low = query_places[axis, own] < places[axis, members[half]]
    yield from _partition_points(places, members[:half], query_places, own[is_low])
    yield from _partition_points(places, members[half:], query_places, own[~is_low])


def _limit_duplicate_points(
    points: np.ndarray, ids: np.ndarray, copies: int
) -> np.ndarray:
    """Rows left when only the lowest ids of equal points are kept; the others could never win a tie."""
    keys = np.einsum("ij,j->i", points, np.sqrt(np.arange(2, points.shape[1] + 2)))
    order = np.lexsort((ids, keys))
    differs = np.r_[True, keys[order[1:]] != keys[order[:-1]]]
    alike = np.flatnonzero(~differs)
    differs[alike] = (points[order[alike]] != points[order[alike - 1]]).any(axis=1)
    return order[_rank_in_run(np.cumsum(differs)) < copies]


def _rank_in_run(ascending: np.ndarray) -> np.ndarray:
    return np.arange(len(ascending)) - np.searchsorted(ascending, ascending)


def _left_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, _squared_norms(points), np.ones(len(points))])


def _right_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack([-2 * points, np.ones(len(points)), _squared_norms(points)])


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
