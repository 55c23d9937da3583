"""Shared Spark utilities for corpus operators: intermediate tables, partition sizing and Arrow UDFs over text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowguard.llm.buffers import chunk_slices
from flowguard.runtime import broadcast_if_small, run_with_metrics
from flowguard.sources.store import TableStore

ARROW_BATCH_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20
# Above this many buckets, a task processes several buckets sequentially.
MAX_TASKS = 200_000

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a compressed table in shared scratch storage, so it survives executor loss."""
    spark = df.sparkSession
    path = TableStore.scratch(spark, "corpus").root
    with _eager_shuffle_cleanup(spark):
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table with small row groups, as rows can be megabytes and readers load thousands at once."""
    options = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
    df.write.options(**options).option("parquet.page.size.row.check.max", 64).parquet(
        path, compression="zstd"
    )


def materialise_lookup(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a narrow lookup table and return it with its row count.

    Small tables are broadcast. Larger ones rely on Spark to split skewed join keys.
    """
    lookup_df, metrics = run_with_metrics(df, stored)
    return broadcast_if_small(lookup_df, metrics["rows"]), metrics["rows"]


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(
    spark: SparkSession, total_size: int | None, bucket_size: int
) -> int:
    """Return the number of ``bucket_size`` buckets needed for ``total_size``, at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-(total_size or 0) // bucket_size))


def group_by_bucket(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group rows by ``bucket``, assigning buckets to partitions round-robin to avoid hash partitioning skew."""
    bucketed_df = df.withColumn("bucket", F.col("bucket").cast("int"))
    return bucketed_df.repartitionById(min(num_buckets, MAX_TASKS), "bucket").groupBy(
        "bucket"
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def sanitise_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, because Spark accepts them but Python cannot decode them."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, adding one byte per row so that empty texts also count."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Broadcast small ``args`` and return a getter that computes ``factory(*args)`` once per worker process."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                *broadcast_state.value["arguments"]
            )
        return broadcast_state.value["built"]

    return get_or_create


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless it has been set explicitly.

    Several copies of a batch are held off-heap and in Python. Text rows easily reach Spark's default of
    64 MB, at which point those copies use a fifth of a small executor's memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables, yielding each as soon as it reaches ``target_bytes``."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) >= target_bytes:
            yield pa.Table.from_batches(pending)
            pending.clear()
    if pending:
        yield pa.Table.from_batches(pending)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so reused Python workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts, so that a task's working memory is independent of the batch size."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 256, chunk_bytes
    )


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``text_col``. Nulls are passed as empty strings.

    Existing columns with the same names are replaced. Only the text column leaves the JVM.
    """
    limit_arrow_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def measure_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(func(texts[chunk])), arrow_schema)
            for chunk in text_chunk_slices(texts)
        ]
        release_memory()
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    temp_col = temp_column_name(df)
    # Mark the UDF nondeterministic so that a later filter on one of the new columns does not evaluate it again.
    metrics_df = df.withColumn(
        temp_col, measure_batch.asNondeterministic()(sanitise_utf8(text_col))
    )
    return metrics_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (max(map(len, df.columns), default=0) + 1)
