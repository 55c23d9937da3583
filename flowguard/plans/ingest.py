"""Ingest raw capture files into the staging table, keeping every field as a string."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.operators.ranking import with_row_numbers
from flowguard.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    local_frame,
    run_with_metrics,
)
from flowguard.schema import CAPTURE_FIELDS
from flowguard.sources.captures import read_captures, read_deliveries
from flowguard.sources.store import TableStore

log = logging.getLogger(__name__)

STAGING = "raw_flows"
QUARANTINE = "capture_quarantine"
LOAD_LOG = "load_log"

_TEXT_COLUMNS = ", ".join(
    f"{name} string" for name in (*CAPTURE_FIELDS, "source_day", "source_file")
)
_SCHEMAS = {
    STAGING: f"record_id bigint, {_TEXT_COLUMNS}",
    QUARANTINE: "source_file string, line_no bigint, line string, reason string",
    LOAD_LOG: "source_file string, source_day string, status string, loaded_lines bigint, rejected_lines bigint",
}


def read_committed(store: TableStore, table: str = STAGING) -> DataFrame:
    """Read the staging, quarantine or load log table, excluding rows from uncommitted loads."""
    loads = store.finished_partitions(LOAD_LOG, "load_no")
    if not loads:
        return local_frame(store.spark, [], _SCHEMAS[table])
    return (
        store.read(table, f"{_SCHEMAS[table]}, load_no bigint")
        .filter(F.col("load_no") <= loads[-1])
        .drop("load_no")
    )


def load_capture_folder(store: TableStore, folder: str) -> DataFrame:
    """Stage the files under ``folder`` that are not yet in the load log, and return the staging table."""
    _write_load(
        store, read_captures(store.spark, folder, skip=read_committed(store, LOAD_LOG))
    )
    return read_committed(store)


def load_deliveries(store: TableStore, deliveries: DataFrame) -> None:
    """Stage new files delivered as rows of ``source_file``, ``source_day`` and ``csv_text``."""
    _write_load(
        store, read_deliveries(deliveries, skip=read_committed(store, LOAD_LOG))
    )


def _write_load(store: TableStore, lines: DataFrame) -> None:
    """Write one load, committing it by writing the load log last. The next load overwrites an uncommitted one."""
    lines = _with_validation_status(lines)
    files = lines.groupBy("source_file", "source_day", "status").agg(
        F.count_if("is_flow").alias("loaded_lines"),
        (F.count("line") - F.count_if("is_flow")).alias("rejected_lines"),
    )
    files, metrics = run_with_metrics(
        files,
        checkpoint,
        loaded=F.sum("loaded_lines"),
        rejected=F.sum("rejected_lines"),
    )
    if not metrics["rows"]:
        log.info("No new capture files")
        return

    file_ids = with_row_numbers(
        files.select("source_file"), "file_no", [], ["source_file"], metrics["rows"]
    )
    file_ids = file_ids.withColumn(
        "file_no", F.col("file_no") + read_committed(store, LOAD_LOG).count()
    )
    staged = _staging_rows(
        lines.filter("is_flow").join(
            broadcast_if_small(file_ids, metrics["rows"]), "source_file"
        )
    )
    load_no = len(store.finished_partitions(LOAD_LOG, "load_no")) + 1
    run_concurrently(
        store.spark,
        lambda: store.replace_partition(STAGING, "load_no", load_no, staged),
        lambda: store.replace_partition(
            QUARANTINE, "load_no", load_no, _quarantine_rows(lines)
        ),
    )
    store.replace_partition(LOAD_LOG, "load_no", load_no, files)
    log.info(
        "Loaded %(rows)d files: %(loaded)d lines staged, %(rejected)d set aside",
        metrics,
    )


def _with_validation_status(lines: DataFrame) -> DataFrame:
    """Add the file-level ``status`` and an ``is_flow`` flag for lines with a valid file header and field count."""
    header_valid = F.col("header")
    comma_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(",")))
    return lines.withColumns(
        {
            "status": F.when(header_valid, "loaded")
            .when(~header_valid, "bad_header")
            .otherwise("empty"),
            "is_flow": F.coalesce(
                header_valid & (comma_count == len(CAPTURE_FIELDS) - 1), F.lit(False)
            ),
        }
    )


def _staging_rows(valid_lines: DataFrame) -> DataFrame:
    """Parse lines into staging rows. Record ids combine file and line numbers, so they are unique and in load order."""
    fields = [
        f"nullif(get(fields, {position}), '') AS {name}"
        for position, name in enumerate(CAPTURE_FIELDS)
    ]
    parsed = valid_lines.withColumn("fields", F.split("line", ","))
    return parsed.selectExpr(
        "shiftleft(file_no, 32) + line_no AS record_id",
        *fields,
        "source_day",
        "source_file",
    )


def _quarantine_rows(lines: DataFrame) -> DataFrame:
    """Return one row per rejected line, plus one row with a null ``line`` per rejected file."""
    has_line = F.col("line").isNotNull()
    is_loaded = F.col("status") == "loaded"
    rejected = lines.filter(
        (has_line & ~F.col("is_flow")) | ((F.col("line_no") == 1) & ~is_loaded)
    )
    reason = (
        F.when(is_loaded, "wrong_field_count")
        .otherwise(F.col("status"))
        .alias("reason")
    )
    return rejected.select(
        "source_file",
        F.when(has_line, F.col("line_no")).alias("line_no"),
        "line",
        reason,
    )
