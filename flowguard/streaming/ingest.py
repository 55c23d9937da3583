"""Streaming jobs that incrementally load staging, the deduplicated flows and the fact table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.operators import cleaning, star
from flowguard.plans.ingest import load_deliveries
from flowguard.plans.rebuild import FACT_TABLE
from flowguard.runtime import checkpoint, run_concurrently, join_null_safe
from flowguard.schema import CAPTURE_FIELDS, COLUMN_TYPES
from flowguard.sources.paths import glob_paths
from flowguard.sources.store import TableStore
from flowguard.streaming.sinks import BATCH_COLUMN, append_batch, start, write_batch

UNIQUE_FLOWS = "unique_flows"
FLOW_KEYS = "unique_flow_keys"
FACT_QUARANTINE = "fact_quarantine"

BATCHES_PER_COMPACTION = 50
_MAX_PRUNED_DATES = 1_000


def start_capture_load(
    deliveries: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Stage incoming files. Redelivered files, however late, are detected by the load log, not streaming state."""
    writer = deliveries.writeStream.foreachBatch(
        lambda batch_df, _: load_deliveries(store, batch_df)
    )
    return start(writer, store, "capture_load", every)


def start_deduplication(
    staged_flows: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Cast, clean and append each unique flow once, regardless of how late its duplicates arrive.

    Streaming state would grow without bound, so seen keys are stored in a table instead. The key includes the
    flow timestamp, so each batch reads only the date partitions it touches. These are compacted periodically.
    """

    def append_new_flows(batch_df: DataFrame, batch_id: int) -> None:
        flows = (
            cleaning.unique_flows(batch_df)
            .drop("copies")
            .withColumn("flow_date", F.to_date("flow_timestamp"))
        )
        if batch_id:
            if batch_id % BATCHES_PER_COMPACTION == 0:
                _compact_keys(store, batch_id)
            flows = checkpoint(flows)
            flows = join_null_safe(
                flows,
                _read_previous_keys(store, flows, batch_id),
                cleaning.FLOW_KEY,
                "left_anti",
            )
        written_flows = write_batch(
            store, UNIQUE_FLOWS, batch_id, flows, partition_by=["flow_date"]
        )
        keys = _select_flow_keys(
            written_flows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        )
        store.append(FLOW_KEYS, keys, partition_by=["key_date"])

    return start(
        staged_flows.writeStream.foreachBatch(append_new_flows),
        store,
        "deduplication",
        every,
    )


def read_unique_flows(store: TableStore) -> DataFrame:
    """Read the current output of :func:`start_deduplication`."""
    fields_ddl = _build_schema_ddl((*CAPTURE_FIELDS, "source_day"))
    return store.read(
        UNIQUE_FLOWS,
        f"record_id bigint, {fields_ddl}, {BATCH_COLUMN} bigint, flow_date date",
    )


def start_fact_load(
    flows: DataFrame,
    dimensions: star.Dimensions,
    store: TableStore,
    id_column: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append flows that match every dimension to the fact table and quarantine the rest."""
    store.prepare_append(
        FACT_TABLE, star.fact_schema(id_column), partition_by=["day_id"]
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: append_batch(
                store,
                "fact_load",
                FACT_TABLE,
                batch_id,
                star.to_facts(batch_df, id_column),
                "day_id",
            ),
            lambda: write_batch(
                store, FACT_QUARANTINE, batch_id, batch_df.filter(~star.has_all_ids())
            ),
        )

    return start(
        star.look_up_dimension_ids(flows, dimensions).writeStream.foreachBatch(
            load_batch
        ),
        store,
        "fact_load",
        every,
    )


def _read_previous_keys(
    store: TableStore, flows: DataFrame, batch_id: int
) -> DataFrame:
    """Read the keys written by previous batches for the dates in ``flows``, listing only those partitions."""
    dates = [
        date
        for (date,) in flows.select(_key_date()).distinct().take(_MAX_PRUNED_DATES + 1)
    ]
    pattern = "*" if len(dates) > _MAX_PRUNED_DATES else f"{{{','.join(dates)}}}"
    partition_paths = glob_paths(
        store.spark, store.path(f"{FLOW_KEYS}/key_date={pattern}")
    )
    keys = store.spark.read.schema(
        f"{_build_schema_ddl(cleaning.FLOW_KEY)}, {BATCH_COLUMN} bigint"
    ).parquet(*partition_paths)
    return keys.filter(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)


def _compact_keys(store: TableStore, batch_id: int) -> None:
    """Compact the key partitions touched by recent batches. Keys are rebuilt from the flows, so replays are safe."""
    previous_flows = read_unique_flows(store).filter(F.col(BATCH_COLUMN) < batch_id)
    recent_dates = (
        previous_flows.filter(F.col(BATCH_COLUMN) >= batch_id - BATCHES_PER_COMPACTION)
        .select(_key_date())
        .distinct()
    )
    dates = [date for (date,) in recent_dates.take(_MAX_PRUNED_DATES + 1)]
    affected_flows = (
        previous_flows
        if len(dates) > _MAX_PRUNED_DATES
        else previous_flows.filter(_key_date().isin(dates))
    )
    store.swap_partitions(FLOW_KEYS, "key_date", _select_flow_keys(affected_flows))


def _select_flow_keys(flows: DataFrame) -> DataFrame:
    return flows.select(
        *cleaning.FLOW_KEY, BATCH_COLUMN, _key_date().alias("key_date")
    ).hint("rebalance", "key_date")


def _key_date() -> Column:
    return F.coalesce(F.col("flow_date").cast("string"), F.lit("none"))


def _build_schema_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in names)
