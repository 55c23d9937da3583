"""Shared Spark utilities, mainly scalability safeguards for lineage, broadcasts and driver collects."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowguard.session import get_checkpoint_dir

BROADCAST_ROWS = 200_000
COLLECT_ROWS = 10_000


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], Any], **metrics: Column
) -> tuple[Any, dict]:
    """Run ``action`` on ``df`` and return its result with the ``rows`` count and ``metrics`` from the same pass."""
    columns = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    observation = Observation()
    result = action(df.observe(observation, *columns))
    return result, observation.get


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``BROADCAST_ROWS``. Assumes ``df`` has few columns."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and use its actual row count to decide whether to broadcast it."""
    checkpointed_df, metrics = run_with_metrics(df, checkpoint)
    return broadcast_if_small(checkpointed_df, metrics["rows"])


def collect_bounded(
    df: DataFrame, description: str, limit: int = COLLECT_ROWS
) -> list[Row]:
    """Collect a small result, such as a class list, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint to the default parallelism if it would use at most half of the cores.

    Large inputs have enough partitions already and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_tagged(dfs: Mapping[str, DataFrame], column: str) -> DataFrame:
    """Union the DataFrames by column name, prepending ``column`` with each row's source key in ``dfs``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(column), "*") for name, df in dfs.items()),
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
