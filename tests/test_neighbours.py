"""Tests for k-NN joins against brute force, on heavy-tailed data with distant clusters and many duplicates."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from flowguard.functions import distances as in_block
from flowguard.functions.distances import find_nearest_pairs
from flowguard.operators import neighbours
from flowguard.runtime import checkpoint, local_frame
from tests.support import brute_force_neighbours, rows

SIZE, K = 1_500, 3
SCHEMA = "flow_id bigint, label string, inputs array<double>"


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(2)
    vectors = rng.standard_t(2, (SIZE, 6))
    vectors[: SIZE // 3] = vectors[0]
    vectors[-200:, 0] += 1e9
    vectors[-300:-200] = vectors[-300:-200].round()
    return (
        rng.permutation(SIZE) - 50,
        rng.choice(["a", "b"], SIZE, p=[0.9, 0.1]),
        vectors,
    )


@pytest.fixture(scope="module")
def points(spark, cloud):
    return checkpoint(
        local_frame(spark, zip(*(values.tolist() for values in cloud)), SCHEMA)
    )


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 100)
    monkeypatch.setattr(neighbours, "SHARD_POINTS", 300)
    monkeypatch.setattr(neighbours, "MOST_PIVOTS", 8)


def expected_pairs(ids, vectors, queries):
    positions, _ = brute_force_neighbours(ids, vectors, K, queries)
    return sorted(
        (ids[query], rank + 1, ids[row[rank]])
        for query, row in zip(queries, positions)
        for rank in range(K)
    )


def collect_pairs(neighbours_df):
    return rows(neighbours_df, "flow_id", "neighbour_rank", "neighbour_id")


def test_broadcast_search_is_exact(spark, points, cloud):
    ids, labels, vectors = cloud
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        actual_pairs = collect_pairs(
            neighbours.find_exact_neighbours(points, K, F.col("label") == "b")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual_pairs == expected_pairs(ids, vectors, np.flatnonzero(labels == "b"))


def test_search_is_exact_above_broadcast_threshold(
    points, cloud, small_cells, monkeypatch
):
    ids, _, vectors = cloud
    monkeypatch.setattr(neighbours, "BROADCAST_POINTS", 10)
    assert collect_pairs(
        neighbours.find_exact_neighbours(points, K, F.lit(True))
    ) == expected_pairs(ids, vectors, range(SIZE))


def test_same_class_search_matches_per_class_brute_force(points, cloud, monkeypatch):
    ids, labels, vectors = cloud
    monkeypatch.setattr(neighbours, "CELL_POINTS", 400)
    class_masks = [labels == label for label in "ab"]
    expected = [
        pair
        for mask in class_masks
        for pair in expected_pairs(ids[mask], vectors[mask], range(mask.sum()))
    ]
    assert collect_pairs(
        neighbours.find_nearest_neighbours(points, K, same_class=True)
    ) == sorted(expected)


def test_approximate_search_returns_k_neighbours_with_high_recall(
    points, cloud, small_cells
):
    ids, _, vectors = cloud
    result_pdf = neighbours.find_nearest_neighbours(
        points, K, reach=neighbours.APPROXIMATE
    ).toPandas()
    distances = (
        result_pdf.pivot(index="flow_id", columns="neighbour_rank", values="distance")
        .loc[ids]
        .to_numpy()
    )
    _, exact_distances = brute_force_neighbours(ids, vectors, K)
    assert not result_pdf.duplicated(["flow_id", "neighbour_id"]).any()
    assert (distances <= 2 * exact_distances).all()
    assert (distances <= exact_distances[:, -1:]).mean() > 0.98


def test_small_input_returns_fewer_than_k_neighbours(spark):
    pair_df = local_frame(spark, [(1, "a", [0.0, 0.0]), (2, "b", [3.0, 4.0])], SCHEMA)
    for result_df in (
        neighbours.find_nearest_neighbours(pair_df, K),
        neighbours.find_exact_neighbours(pair_df, K, F.lit(True)),
    ):
        assert rows(result_df, "flow_id", "neighbour_label", "distance") == [
            (1, "b", 5.0),
            (2, "a", 5.0),
        ]
    assert neighbours.find_nearest_neighbours(pair_df, K, same_class=True).isEmpty()
    assert neighbours.find_exact_neighbours(pair_df, K, F.lit(False)).isEmpty()


@settings(database=None, deadline=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(2, 30), st.just(3)),
        elements=st.sampled_from([0, 0.1, 1, -1, 1e8, 1e8 + 1]),
    )
)
def test_block_search_breaks_ties_by_id_despite_rounding(vectors):
    ids = np.arange(len(vectors))[::-1]
    _, neighbour_idx, _ = find_nearest_pairs(
        vectors, ids, vectors, ids, K, np.full(len(ids), np.inf)
    )
    assert (
        neighbour_idx.tolist()
        == brute_force_neighbours(ids, vectors, K)[0].ravel().tolist()
    )


def test_oversized_cell_at_max_depth_raises(points, small_cells, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_LEVELS", 1)
    with pytest.raises(RuntimeError, match="still has more than 100 points"):
        neighbours.find_nearest_neighbours(points, K)


def test_block_search_is_exact_and_prunes_most_pairs(monkeypatch):
    angles = np.random.default_rng(7).random((6_000, 2)) * 2 * np.pi
    vectors = np.hstack([np.sin(angles), np.cos(angles)])
    ids = np.arange(len(angles))
    original_partition = np.partition
    comparison_counts = []

    def partition_spy(squared_distances, *args, **kwargs):
        comparison_counts.append(squared_distances.size)
        return original_partition(squared_distances, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(np, "partition", partition_spy)
        _, neighbour_idx, _ = find_nearest_pairs(
            vectors, ids, vectors, ids, K, np.full(len(ids), np.inf)
        )
    queries = range(0, len(ids), 10)
    np.testing.assert_array_equal(
        neighbour_idx.reshape(-1, K)[queries],
        brute_force_neighbours(ids, vectors, K, queries)[0],
    )
    assert len(ids) < sum(comparison_counts) < len(ids) ** 2 / 10


def test_block_search_breaks_ties_by_id_across_boxes(cloud, monkeypatch):
    ids, _, vectors = cloud
    monkeypatch.setattr(in_block, "_BOX_POINTS", 5)
    _, neighbour_idx, _ = find_nearest_pairs(
        vectors, ids, vectors, ids, K, np.full(SIZE, np.inf)
    )
    assert (
        neighbour_idx.tolist()
        == brute_force_neighbours(ids, vectors, K)[0].ravel().tolist()
    )


def test_only_boundary_points_are_shuffled_to_other_cells(spark, monkeypatch):
    vectors = np.random.default_rng(8).random((SIZE, 2))
    ids = np.arange(SIZE)
    points_df = local_frame(
        spark, zip(ids.tolist(), ["a"] * SIZE, vectors.tolist()), SCHEMA
    )
    original_cell_search = neighbours._meet_in_cells
    shuffled_counts = []

    def cell_search_spy(queries_df, *args):
        shuffled_counts.append(queries_df.count())
        return original_cell_search(queries_df, *args)

    monkeypatch.setattr(neighbours, "CELL_POINTS", 1_000)
    monkeypatch.setattr(neighbours, "_meet_in_cells", cell_search_spy)
    assert collect_pairs(
        neighbours.find_nearest_neighbours(points_df, K)
    ) == expected_pairs(ids, vectors, range(SIZE))
    assert 0 < sum(shuffled_counts) < SIZE / 2
