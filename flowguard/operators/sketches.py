"""Mergeable rank sketches of many columns at once (based on Manku, Rajagopalan and Lindsay 1998).

Each task sorts chunks of its rows and keeps evenly spaced values, weighted by the number of rows they
represent. These sketches are merged in a tree. The error bound is deterministic, not probabilistic, and on
78 columns this is several times faster than ``percentile_approx``, which sorts boxed numbers.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType

from flowguard.functions.arrays import double_array
from flowguard.functions.vectors import to_matrix

# Maximum number of tasks whose sketches are merged at once, and of values that a task holds in memory.
MERGE_FAN_IN = 64
CHUNK_VALUES = 8_000_000

RankSelector = Callable[[int], Sequence[int]]


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks: RankSelector,
    relative_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``value_count`` n and the values at ``ranks(n)`` (``quantiles``) per group and column (``feature``).

    Ranks are zero-based. The value returned for rank r has a true rank between r and ``r + relative_error * n``.
    Ranks of 0 or below return the minimum. Nulls and NaN are skipped.
    """
    values_df = df.select(*by, double_array(columns).alias("values"))
    tree_depth = max(
        math.ceil(math.log(max(values_df.rdd.getNumPartitions(), 1), MERGE_FAN_IN)), 1
    )
    resolution = math.ceil(tree_depth / relative_error)

    def merge_by_key(
        sketches: DataFrame,
        keys: list[str],
        output_column: str,
        output_type: DataType,
        finalize_fn: Callable,
    ) -> DataFrame:
        """Merge sketches one group and column at a time, so a task never holds all of them in memory."""
        arrow_type = to_arrow_type(output_type)

        def merge_group(group: pa.Table) -> pa.Table:
            result = pa.array(
                [finalize_fn(*_merge_sketches(group["summary"].to_pylist()))],
                arrow_type,
            )
            count = group["value_count"].to_numpy().sum(keepdims=True)
            return pa.table(
                {
                    **{column: group[column][:1] for column in keys},
                    "value_count": count,
                    output_column: result,
                }
            )

        schema = sketches.select(*keys, "value_count").schema.add(
            output_column, output_type
        )
        return sketches.groupBy(*keys).applyInArrow(merge_group, schema)

    schema = (
        values_df.select(*by)
        .schema.add("feature", "string")
        .add("value_count", "long")
        .add("summary", "binary")
    )
    sketches = values_df.mapInArrow(
        partial(_build_sketches, by=list(by), columns=columns, resolution=resolution),
        schema,
    )
    sketches, keys = sketches.withColumn("branch", F.spark_partition_id()), [
        *by,
        "feature",
    ]
    for _ in range(tree_depth - 1):
        sketches = sketches.withColumn("branch", F.expr(f"branch DIV {MERGE_FAN_IN}"))
        sketches = merge_by_key(
            sketches,
            [*keys, "branch"],
            "summary",
            BinaryType(),
            partial(_compress_sketch, resolution=resolution),
        )
    return merge_by_key(
        sketches,
        keys,
        "quantiles",
        ArrayType(DoubleType()),
        partial(_select_at_ranks, ranks=ranks),
    )


def _build_sketches(
    batches: Iterator[pa.RecordBatch],
    by: list[str],
    columns: Sequence[str],
    resolution: int,
) -> Iterator[pa.RecordBatch]:
    for keys, blocks in _iter_chunks(batches, by, CHUNK_VALUES // len(columns)):
        indexed_keys = keys.append_column("row", [np.arange(len(keys))]) if by else None
        groups = (
            indexed_keys.group_by(by).aggregate([("row", "list")])
            if by
            else pa.table({"row_list": [None]})
        )
        group_indices = [
            rows.values.to_numpy() if by else slice(None) for rows in groups["row_list"]
        ]
        for position, name in enumerate(columns):
            values = np.concatenate([block[position] for block in blocks])
            sorted_groups = [
                np.sort(group[~np.isnan(group)])
                for group in map(values.__getitem__, group_indices)
            ]
            sketch_columns = {
                "feature": [name] * len(sorted_groups),
                "value_count": list(map(len, sorted_groups)),
                "summary": [
                    _compress_sketch(group, np.arange(1, len(group) + 1), resolution)
                    for group in sorted_groups
                ],
            }
            yield from pa.table(
                {key: groups[key] for key in by} | sketch_columns
            ).to_batches()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], by: list[str], rows: int
) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
    """Yield chunks of about ``rows`` rows as group keys and transposed value blocks (one row per input column).

    The blocks hold the only copy of the values and are released before the next chunk is read.
    """
    keys, blocks = [], []
    for batch in filter(len, batches):
        # Copy the keys, since a zero-copy selection would keep the whole batch in memory.
        keys.append(batch.select(by).take(np.arange(len(batch))))
        blocks.append(to_matrix(batch["values"]).T.copy())
        if sum(block.shape[1] for block in blocks) >= rows:
            yield pa.Table.from_batches(keys), blocks
            keys.clear()
            blocks.clear()
    if blocks:
        yield pa.Table.from_batches(keys), blocks


def _compress_sketch(values: np.ndarray, up_to: np.ndarray, resolution: int) -> bytes:
    """Serialize about ``resolution`` of the sorted values, adding each dropped value's weight to the next retained one."""
    if not len(values):
        return b""
    total_weight = up_to[-1]
    sample_idx = np.searchsorted(
        up_to,
        np.append(
            np.arange(1, total_weight, total_weight // resolution + 1), total_weight
        ),
    )
    sample_idx = sample_idx[
        np.append(values[sample_idx[:-1]] != values[sample_idx[1:]], True)
    ]
    return np.column_stack(
        [values[sample_idx], np.diff(up_to[sample_idx], prepend=0)]
    ).tobytes()


def _merge_sketches(sketches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Merge serialized sketches into sorted values and their cumulative row counts."""
    values, weights = np.frombuffer(b"".join(sketches)).reshape(-1, 2).T
    sort_idx = np.argsort(values, kind="stable")
    return values[sort_idx], np.cumsum(weights[sort_idx]).astype(np.int64)


def _select_at_ranks(
    values: np.ndarray, up_to: np.ndarray, ranks: RankSelector
) -> np.ndarray | None:
    return (
        values[np.searchsorted(up_to, ranks(int(up_to[-1])), side="right")]
        if len(values)
        else None
    )
