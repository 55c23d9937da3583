"""Queries that ingest capture files into staging and clean the staged flows."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import audits, cleaning
from flowguard.plans import ingest, rebuild
from flowguard.queries.common import (
    FLAT_FLOW_COLUMNS,
    FLOW_COLUMNS,
    select_output_columns,
)
from flowguard.sources.captures import land_deliveries
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table


def load_capture_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the capture CSVs to a landing directory, stage the raw rows, and return the staging table."""
    store = TableStore.scratch(spark, "captures")
    landing_dir = land_deliveries(read_table(spark, folder, "capture_files"), store)
    return select_output_columns(
        ingest.load_capture_folder(store, landing_dir),
        *FLOW_COLUMNS,
        "label",
        "source_day",
        "source_file"
    )


def quarantined_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined files and lines with their location and reason, to report to the network tap's owner."""
    store = TableStore.scratch(spark, "captures")
    ingest.load_deliveries(store, read_table(spark, folder, "capture_files"))
    return ingest.read_committed(store, ingest.QUARANTINE)


def type_raw_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the staged columns to their target types. Values that fail to cast become null."""
    typed = rebuild.write_typed(
        TableStore.scratch(spark, "typed"), _read_staged_flows(spark, folder)
    )
    return select_output_columns(
        typed, "record_id", *FLOW_COLUMNS, "label", "source_day"
    )


def cast_failure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful casts and each type of cast failure per staged column."""
    return audits.count_cast_outcomes(_read_staged_flows(spark, folder))


def repair_afternoon_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged row's timestamp before and after correcting for the missing PM marker."""
    repaired = _read_repaired_flows(spark, folder).withColumnRenamed(
        "flow_timestamp", "repaired_at"
    )
    return select_output_columns(
        repaired, "record_id", "source_day", "recorded_at", "repaired_at", "shifted"
    )


def clock_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shifted row count and the hour range before and after repair for each capture session."""
    return audits.summarise_clock_repair(_read_repaired_flows(spark, folder))


def deduplicate_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged flows, returning the first row of each with its occurrence count."""
    flows = rebuild.write_deduplicated(
        TableStore.scratch(spark, "deduplicated"), _read_staged_flows(spark, folder)
    )
    return select_output_columns(
        flows, "record_id", *FLOW_COLUMNS, "label", "source_day", "copies"
    )


def dedup_protocol_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find flows that are merged across protocols because the deduplication key excludes the protocol."""
    return audits.find_protocol_collisions(
        cleaning.type_and_repair(
            cleaning.keep_measures(_read_staged_flows(spark, folder))
        )
    )


def reject_invalid_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid flows and return the rejected rows with the failed check and column."""
    rejected = rebuild.write_valid(
        TableStore.scratch(spark, "valid"),
        cleaning.type_flows(_read_staged_flows(spark, folder)),
    )
    return rejected.select("record_id", "source_file", "reason", "column_name")


def standardize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw label with its standardized label and row count."""
    return audits.count_label_variants(_read_staged_flows(spark, folder))


def derive_flow_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the binary label (benign or attack) and port group for each staged row."""
    derived = cleaning.with_derived_columns(
        cleaning.type_flows(_read_staged_flows(spark, folder))
    )
    return derived.select(
        "record_id", "label", "destination_port", "binary_label", "port_group"
    )


def cleaning_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows retained and removed by each cleaning stage."""
    return audits.count_rows_by_stage(_read_staged_flows(spark, folder))


def rebuild_clean_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Run all cleaning stages, then write and return the flat table."""
    flows = rebuild.write_flat_table(
        TableStore.scratch(spark, "clean"), _read_staged_flows(spark, folder)
    )
    return select_output_columns(flows, "record_id", *FLAT_FLOW_COLUMNS)


def _read_staged_flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_flows")


def _read_repaired_flows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.type_and_repair(_read_staged_flows(spark, folder))
