import numpy as np
import pytest

from flowguard.llm.multi_index import ProductQuantiser
from flowguard.llm.vector_search import VectorIndex
from flowguard.runtime import local_frame
from tests.llm.support import with_conflicting_columns
from tests.support import rows


def make_vectors_df(spark, records):
    return with_conflicting_columns(
        local_frame(spark, records, "vec_id bigint, embedding array<double>")
    ).repartition(3)


def brute_force_top_k(matrix, query_id, k):
    order = np.lexsort(
        (np.arange(len(matrix)), -(matrix * matrix[query_id]).sum(axis=1))
    )
    return order[order != query_id][:k].tolist()


def test_cells_are_probed_in_descending_inner_product_order():
    rng = np.random.default_rng(1)
    quantiser = ProductQuantiser.fit(rng.normal(size=(500, 7)), 9)
    query = rng.normal(size=7)
    inner_products = np.add.outer(
        quantiser.first @ query[:4], quantiser.second @ query[4:]
    ).ravel()
    probed_cells = quantiser.nearest_cells(query, 1_000)
    assert probed_cells.tolist() == np.argsort(-inner_products).tolist()
    assert quantiser.visits_to_reach(query, probed_cells).tolist() == list(range(1, 82))


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven lengths"])
def test_meets_recall_target_beyond_calibration_queries(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(8_000, 24))
    if shape == "clustered":
        matrix += 4 * rng.normal(size=(40, 24))[np.arange(8_000) % 37]
    elif shape == "uneven lengths":
        matrix *= rng.lognormal(size=(8_000, 1))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = VectorIndex.build(vectors_df, sample_rows=2_000, block_bytes=100_000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = index.search(queries_df, 10, calibration_queries=100)
    actual = rows(result_df)

    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 8_000, 20) for rank in range(1, 11)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], rel=1e-12
    )
    exact = {
        query_id: brute_force_top_k(matrix, query_id, 10)
        for query_id in range(0, 8_000, 20)
    }
    recall = np.mean([vec_id in exact[query_id] for query_id, _, vec_id, _ in actual])
    assert recall >= 0.92 and index.recall(queries_df, result_df, 10) == pytest.approx(
        recall
    )


def test_splits_oversized_cell_and_breaks_ties_by_smallest_id(spark, tmp_path):
    matrix = np.random.default_rng(3).normal(size=(1_500, 8))
    matrix[::3] = 5 * matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    VectorIndex.build(vectors_df, block_bytes=64 * 100).save(str(tmp_path / "index"))
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    assert max(len(ids) // 8 for (ids,) in index.blocks.select("ids").collect()) < 160
    assert [
        row[2] for row in rows(index.search(vectors_df.filter("vec_id = 6"), 4))
    ] == [0, 3, 9, 12]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    valid_records = [
        (1, [1.0, 2.0, 0.0]),
        (2, [-1.0, 0.0, 3.0]),
        (2, [-1.0, 0.0, 3.0]),
        (3, [4.0]),
        (3, [9.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*valid_records, (None, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)],
    )
    expected = [
        (1, 1, 3, 4.0),
        (1, 2, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 3, -4.0),
        (3, 1, 1, 4.0),
        (3, 2, 2, -4.0),
    ]
    assert rows(VectorIndex.build(vectors_df).search(vectors_df, 20)) == expected


@pytest.mark.parametrize(("indexed", "asked"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_search_returns_no_rows_without_queries_or_candidates(spark, indexed, asked):
    index = VectorIndex.build(make_vectors_df(spark, [(1, [1.0])] * indexed))
    assert index.search(make_vectors_df(spark, [(1, [1.0])] * asked), 3).collect() == []
