"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowguard.operators.ranking import top_n_per_group
from flowguard.sources.paths import publish_partitions
from flowguard.sources.store import TableStore

BATCH_COLUMN = "batch_id"
BATCHES_PER_SNAPSHOT = 50


def start(
    writer: DataStreamWriter,
    store: TableStore,
    stream_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, checkpointing to ``store`` so that it resumes on restart.

    The query runs every ``trigger_interval`` (e.g. '30 seconds'). If unset, it processes all available data and stops.
    """
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", _get_progress_store(store, stream_name).root
    ).start()


def write_batch(
    store: TableStore,
    table: str,
    batch_id: int,
    df: DataFrame,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a batch to its own table partition, which is overwritten on replay."""
    return store.replace_partition(table, BATCH_COLUMN, batch_id, df, partition_by)


def append_batch(
    store: TableStore,
    stream_name: str,
    table: str,
    batch_id: int,
    df: DataFrame,
    partition_by: str,
) -> None:
    """Append a batch exactly once to a partitioned table shared with other writers, without reading the table.

    The batch is staged in the stream's checkpoint directory, and its files are then moved into the table.
    A replay skips the completed staging step and moves only the remaining files.
    """
    staging = _get_progress_store(store, stream_name).child(table)
    batch_dir = f"{BATCH_COLUMN}={batch_id:d}"
    if not staging.has(batch_dir):
        staging.write(batch_dir, df, [partition_by])
    publish_partitions(store.spark, staging.path(batch_dir), store.path(table))


def _get_progress_store(store: TableStore, stream_name: str) -> TableStore:
    return store.child(f"stream_progress/{stream_name}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in which each batch upserts rows by key.

    Parquet files are immutable, so each batch writes only its own rows and readers select the latest row
    per key. A full snapshot is written periodically to limit the number of batches to read.
    """

    store: TableStore
    name: str
    key: Sequence[str]

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return the rows that were written."""
        previous_ids = [
            existing_id for existing_id in self._batches() if existing_id < batch_id
        ]
        if previous_ids and len(previous_ids) % BATCHES_PER_SNAPSHOT == 0:
            df = self._newest(
                self._read(previous_ids).unionByName(
                    df.withColumn(BATCH_COLUMN, F.lit(batch_id))
                )
            )
        return write_batch(self.store, self.name, batch_id, df)

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding any batch that is still being written."""
        return self._newest(self._read(self._batches()))

    def _batches(self) -> list[int]:
        return self.store.finished_partitions(self.name, BATCH_COLUMN)

    def _read(self, batch_ids: list[int]) -> DataFrame:
        snapshot_index = (
            (len(batch_ids) - 1) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
        )
        return self.store.read(self.name).filter(
            F.col(BATCH_COLUMN).isin(batch_ids[snapshot_index:])
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, "_age", self.key, [F.desc(BATCH_COLUMN)], 1).drop(
            "_age", BATCH_COLUMN
        )
