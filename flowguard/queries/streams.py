"""Queries that run each streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import star
from flowguard.operators.cleaning import FLOW_KEY
from flowguard.plans.ingest import LOAD_LOG, read_committed
from flowguard.plans.rebuild import read_facts
from flowguard.queries.common import select_output_columns, read_stored_dimensions
from flowguard.runtime import union_tagged
from flowguard.sources.store import TableStore
from flowguard.sources.tables import stream_table
from flowguard.streaming import detection, ingest


def stream_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each delivered file once, and return the load log."""
    store = TableStore.scratch(spark, "capture-stream")
    ingest.start_capture_load(
        stream_table(spark, data_dir, "capture_files"), store
    ).awaitTermination()
    return read_committed(store, LOAD_LOG)


def stream_deduplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, clean and deduplicate the staged flows."""
    store = TableStore.scratch(spark, "flow-stream")
    ingest.start_deduplication(
        stream_table(spark, data_dir, "raw_flows"), store
    ).awaitTermination()
    return select_output_columns(
        ingest.read_unique_flows(store),
        *FLOW_KEY,
        "record_id",
        "protocol",
        "source_day"
    )


def stream_flow_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming flows to the current dimensions and return their keys and destination (facts or quarantine)."""
    store = TableStore.scratch(spark, "fact-stream")
    flows = stream_table(spark, data_dir, "typed_flows")
    ingest.start_fact_load(
        flows, read_stored_dimensions(spark, data_dir), store, "flow_id"
    ).awaitTermination()
    outputs = {
        "facts": read_facts(store, "flow_id"),
        "quarantine": store.read(ingest.FACT_QUARANTINE),
    }
    id_columns = ["flow_id", *star.ID_COLUMNS]
    tagged_df = union_tagged(
        {destination: df.select(id_columns) for destination, df in outputs.items()},
        "written_to",
    )
    return tagged_df.select(*id_columns, "written_to")


def stream_signature_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signature alerts per hour and label, including late-arriving flows."""
    store = TableStore.scratch(spark, "alert-stream")
    detection.start_alert_counts(
        stream_table(spark, data_dir, "upload_flows"), store
    ).awaitTermination()
    counts = store.read(detection.ALERT_COUNTS)
    return select_output_columns(counts, *counts.columns)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the summary metrics for each run and detector as predictions arrive."""
    store = TableStore.scratch(spark, "metric-stream")
    detection.start_model_metrics(
        stream_table(spark, data_dir, "prediction_log"), store
    ).awaitTermination()
    return (
        detection.model_metrics(store)
        .current()
        .select(
            "run_id",
            "detector",
            "test_rows",
            "correct_rows",
            "class_count",
            "accuracy",
            "f1_macro",
            "f1_weighted",
        )
    )
