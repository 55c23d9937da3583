"""Approximate nearest neighbour search by inner product, using an inverted multi-index stored in a Spark table.

Entries are ordered by cell and split into blocks of bounded size, so a skewed cell spans multiple blocks.
Each query probes its nearest cells. Queries are batched, joined to the blocks containing those cells, and
scored against the original vectors of the probed entries.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.numeric import SEED, draw, uniform
from flowguard.llm.buffers import (
    group_indices_by_bucket,
    offsets_of,
    concat_ranges,
    run_offsets,
    whole,
)
from flowguard.llm.execution import (
    compute_bucket_count,
    limit_arrow_batches,
    cache_per_worker,
    stored,
    write_table,
)
from flowguard.llm.multi_index import ProductQuantiser
from flowguard.operators.ranking import top_n_per_group
from flowguard.runtime import local_frame, run_with_metrics

log = logging.getLogger(__name__)

MAX_CENTROIDS = 1024
BLOCK_BYTES = 4 << 20

_ENTRIES_PER_CELL = 16
_QUERIES_PER_BATCH = 256
_PROBES_PER_BATCH = 2_000_000
_FEWEST_BLOCK_ENTRIES = 256
_MOST_BLOCK_ENTRIES = 8192
_BLOCK_SCHEMA = "block bigint, ids binary, cells binary, vectors binary"
_LAYOUT_SCHEMA = "first array<array<double>>, second array<array<double>>, cell_offsets array<bigint>, block_entries int"
_QUERY_BATCH_SCHEMA = "block bigint, query_ids binary, queries binary, visited_cells binary, visitors binary"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, cell int"


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An inverted multi-index: the quantiser, cell offsets and stored blocks of ``block_entries`` entries each.

    Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id or
    vector is null, or if the vector is zero or contains a null or non-finite value. Rows are deduplicated by id,
    keeping the vector that sorts first. Shorter vectors are zero-padded.
    """

    quantiser: ProductQuantiser
    cell_offsets: np.ndarray
    block_entries: int
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        block_bytes: int = BLOCK_BYTES,
        seed: int = SEED,
    ) -> Self:
        """Index all vectors, fitting the codebooks on a sample of up to about ``sample_rows`` vectors."""
        limit_arrow_batches(vectors.sparkSession)
        valid_vectors, metrics = run_with_metrics(
            _clean_vectors(vectors), stored, dimension=F.max(F.size("embedding"))
        )
        dimension = max(metrics["dimension"] or 0, 2)
        _, sample = _sample_vectors(
            valid_vectors, metrics["rows"], sample_rows, dimension, seed
        )
        centroid_count = int(
            np.clip(np.sqrt(metrics["rows"] / _ENTRIES_PER_CELL), 2, MAX_CENTROIDS)
        )
        quantiser = ProductQuantiser.fit(
            sample if len(sample) else np.zeros((1, dimension)), centroid_count
        )

        @F.arrow_udf("bigint")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                quantiser.cells(_to_embedding_matrix(embeddings, dimension))
            )

        cell_counts = (
            valid_vectors.groupBy(assign_cell("embedding").alias("cell"))
            .count()
            .toArrow()
        )
        cell_sizes = np.zeros(quantiser.cell_count, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        block_entries = _compute_block_size(
            vectors.sparkSession, metrics["rows"], block_bytes // (8 * dimension)
        )
        layout = cache_per_worker(vectors.sparkSession, offsets_of, cell_sizes)
        salted = valid_vectors.withColumn("draw", draw(seed, "place", "vec_id"))
        schema = "vec_id bigint, embedding array<double>, cell bigint, block bigint"
        assigned = salted.mapInArrow(
            partial(_assign_cells_and_blocks, quantiser, layout, block_entries), schema
        )
        blocks = assigned.groupBy("block").applyInArrow(
            lambda rows: _pack_block(dimension, rows), _BLOCK_SCHEMA
        )
        return cls(quantiser, offsets_of(cell_sizes), block_entries, stored(blocks))

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        calibration_queries: int = 256,
        seed: int = SEED,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Matches with the query's own id are excluded, and ties are broken by the smaller id. Each query returns ``k``
        rows unless the index has fewer other vectors. The probe count is shared by all queries and calibrated to
        reach ``recall`` against a brute-force search on a random sample of about ``calibration_queries`` queries.
        """
        spark = queries.sparkSession
        valid_queries, metrics = run_with_metrics(_clean_vectors(queries), stored)
        sample = _sample_vectors(
            valid_queries,
            metrics["rows"],
            calibration_queries,
            self.quantiser.dimension,
            seed,
        )
        probe_count = self._visits_for_recall(*sample, k, recall)

        layout = cache_per_worker(spark, np.asarray, self.cell_offsets)
        route_queries = partial(
            _walk, self.quantiser, layout, self.block_entries, probe_count, k
        )
        query_batches = valid_queries.repartition(
            compute_bucket_count(spark, metrics["rows"], 16 * _QUERIES_PER_BATCH)
        ).mapInArrow(route_queries, _QUERY_BATCH_SCHEMA)
        return _top_k_matches(
            query_batches.join(self.blocks, "block").mapInArrow(
                partial(_rerank, k), _MATCH_SCHEMA
            ),
            k,
        ).drop("cell")

    def recall(
        self,
        queries: DataFrame,
        matches: DataFrame,
        k: int,
        sample_queries: int = 1024,
        seed: int = 1,
    ) -> float:
        """Estimate the recall@k of ``matches`` against a brute-force search on a sample of the queries."""
        valid_queries, metrics = run_with_metrics(_clean_vectors(queries), stored)
        ground_truth = self._exact(
            *_sample_vectors(
                valid_queries,
                metrics["rows"],
                sample_queries,
                self.quantiser.dimension,
                seed,
            ),
            k,
        )
        hits = ground_truth.join(
            matches.selectExpr("query_id", "vec_id", "1D AS hit"),
            ["query_id", "vec_id"],
            "left",
        )
        return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]

    def save(self, path: str) -> None:
        codebooks = self.quantiser.first.tolist(), self.quantiser.second.tolist()
        layout = [(*codebooks, self.cell_offsets.tolist(), self.block_entries)]
        write_table(self.blocks, f"{path}/blocks")
        local_frame(self.blocks.sparkSession, layout, _LAYOUT_SCHEMA).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        first_codebook, second_codebook, cell_offsets, block_entries = (
            spark.read.parquet(f"{path}/layout").first()
        )
        quantiser = ProductQuantiser(
            np.array(first_codebook), np.array(second_codebook)
        )
        return cls(
            quantiser,
            np.array(cell_offsets),
            block_entries,
            spark.read.parquet(f"{path}/blocks"),
        )

    def _exact(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
        sample = cache_per_worker(self.blocks.sparkSession, tuple, (query_ids, queries))
        return _top_k_matches(
            self.blocks.mapInArrow(
                partial(_brute_force_search, k, sample), _MATCH_SCHEMA
            ),
            k,
        )

    def _visits_for_recall(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> int:
        ground_truth = self._exact(query_ids, queries, k).toArrow()
        match_query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        required_probes = [
            self.quantiser.visits_to_reach(query, cells[match_query_ids == query_id])
            for query_id, query in zip(query_ids, queries)
        ]
        probe_count = (
            int(np.quantile(np.concatenate(required_probes), recall, method="higher"))
            if len(cells)
            else 1
        )
        log.info(
            "A recall of %.2f on the sample takes %d of %d cells",
            recall,
            probe_count,
            self.quantiser.cell_count,
        )
        return probe_count


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _compute_block_size(spark: SparkSession, row_count: int, capacity: int) -> int:
    """Return a uniform number of entries per block, reduced for small indexes so that every task has work."""
    max_entries = int(np.clip(capacity, 1, _MOST_BLOCK_ENTRIES))
    return min(
        max_entries,
        max(
            _FEWEST_BLOCK_ENTRIES,
            -(-row_count // compute_bucket_count(spark, row_count, max_entries)),
        ),
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    with_random = vectors.withColumn("draw", uniform(seed, "sample", "vec_id"))
    sample = (
        with_random.filter(F.col("draw") * row_count < sample_size)
        .toArrow()
        .sort_by("draw")
    )
    return sample["vec_id"].to_numpy(), _to_embedding_matrix(
        whole(sample["embedding"]), dimension
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(
        matches, "rank", ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score", "cell")


def _to_embedding_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimension]


def _assign_cells_and_blocks(
    quantiser: ProductQuantiser,
    layout: Callable[[], np.ndarray],
    block_entries: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each vector to a cell, then to a block based on a random offset within that cell."""
    for batch in batches:
        cells = quantiser.cells(
            _to_embedding_matrix(batch["embedding"], quantiser.dimension)
        )
        starts = layout()[cells]
        stops = layout()[cells + 1]
        blocks = (starts + batch["draw"].to_numpy() % (stops - starts)) // block_entries
        yield batch.drop_columns("draw").append_column(
            "cell", pa.array(cells)
        ).append_column("block", pa.array(blocks))


def _pack_block(dimension: int, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("cell")
    arrays = {
        "ids": entries["vec_id"].to_numpy(),
        "cells": entries["cell"].to_numpy().astype(np.int32),
        "vectors": _to_embedding_matrix(whole(entries["embedding"]), dimension),
    }
    return pa.table(
        {"block": entries["block"][:1]}
        | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _walk(
    quantiser: ProductQuantiser,
    layout: Callable[[], np.ndarray],
    block_entries: int,
    probe_count: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Select the cells to probe for each query, and batch the queries by the blocks containing those cells."""
    offsets = layout()
    chunk_size = int(np.clip(_PROBES_PER_BATCH // probe_count, 1, _QUERIES_PER_BATCH))
    cell_sizes = np.diff(offsets)

    def select_probe_cells(query: np.ndarray) -> np.ndarray:
        cells = quantiser.nearest_cells(query, probe_count)
        while cell_sizes[cells].sum() <= k and len(cells) < quantiser.cell_count:
            cells = quantiser.nearest_cells(query, 2 * len(cells))
        return cells[cell_sizes[cells] > 0].astype(np.int32)

    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        query_ids = chunk["vec_id"].to_numpy()
        queries = _to_embedding_matrix(chunk["embedding"], quantiser.dimension)
        probe_lists = list(map(select_probe_cells, queries))
        cells, query_indices = np.concatenate(probe_lists), np.repeat(
            np.arange(len(probe_lists)), list(map(len, probe_lists))
        )
        first_blocks = offsets[cells] // block_entries
        block_counts = (offsets[cells + 1] - 1) // block_entries - first_blocks + 1
        cells, query_indices = np.repeat(cells, block_counts), np.repeat(
            query_indices, block_counts
        )
        order, blocks, bounds = group_indices_by_bucket(
            concat_ranges(first_blocks, block_counts)
        )
        for block, probe_indices in zip(blocks, np.split(order, bounds[1:-1])):
            probe_indices = probe_indices[
                np.argsort(cells[probe_indices], kind="stable")
            ]
            unique_indices, local_indices = np.unique(
                query_indices[probe_indices], return_inverse=True
            )
            arrays = (
                query_ids[unique_indices],
                queries[unique_indices],
                cells[probe_indices],
                local_indices.astype(np.uint16),
            )
            columns = [[block], *([array.tobytes()] for array in arrays)]
            yield pa.record_batch(
                columns, ["block", "query_ids", "queries", "visited_cells", "visitors"]
            )


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score each query batch against the probed cells in its block, keeping the top ``k`` entries per query."""
    for row in _iter_rows(batches):
        block, query_ids = _Block(row), np.frombuffer(row["query_ids"], np.int64)
        queries = np.frombuffer(row["queries"]).reshape(len(query_ids), -1)
        cells, query_indices = np.frombuffer(
            row["visited_cells"], np.int32
        ), np.frombuffer(row["visitors"], np.uint16)
        bounds = run_offsets(cells)
        starts, stops = (
            np.searchsorted(block.cells, cells[bounds[:-1]], side).tolist()
            for side in ("left", "right")
        )
        scores = np.full((len(queries), len(block.ids)), -np.inf)
        for (lo, hi), start, stop in zip(pairwise(bounds.tolist()), starts, stops):
            scores[query_indices[lo:hi], start:stop] = (
                queries[query_indices[lo:hi]] @ block.vectors[start:stop].T
            )
        yield block.best(k, query_ids, queries, scores)


def _brute_force_search(
    k: int, sample: Callable[[], tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_ids, queries = sample()
    for block in map(_Block, _iter_rows(batches)):
        yield block.best(k, query_ids, queries, queries @ block.vectors.T)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(
        batch[i : i + 1].to_pylist() for batch in batches for i in range(len(batch))
    )


class _Block:
    """A deserialised index block, with entries sorted by cell."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.cells = np.frombuffer(row["cells"], np.int32)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)

    def best(
        self, k: int, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top ``k`` entries per query. ``scores`` must be ``-inf`` for entries that were not probed.

        Matrix multiplication may round the scores of identical vectors differently, so candidates above or near
        the cutoff are rescored with a fixed summation order.
        """
        scores[query_ids[:, None] == self.ids] = -np.inf
        kth_index = max(len(self.ids) - k, 0)
        tolerance = 1e-12 * np.abs(queries) @ np.abs(self.vectors).max(axis=0)
        cutoffs = np.partition(scores, kth_index)[:, kth_index] - tolerance
        rows, entries = np.nonzero((scores >= cutoffs[:, None]) & (scores > -np.inf))
        chunks = np.array_split(np.arange(len(rows)), len(rows) // 4096 + 1)
        exact_scores = np.concatenate(
            [
                (queries[rows[chunk]] * self.vectors[entries[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        bounds = run_offsets(rows)
        top_k = np.lexsort((self.ids[entries], -exact_scores, rows))[
            concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))
        ]
        columns = (
            query_ids[rows[top_k]],
            self.ids[entries[top_k]],
            exact_scores[top_k],
            self.cells[entries[top_k]],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score", "cell"])
