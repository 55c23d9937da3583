"""End-to-end pipeline from a folder of capture files to the dashboard tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.detectors.boosting import FULL_SCHEDULE
from flowguard.detectors.boosting_steps import BoostingSettings
from flowguard.plans import ingest, maintenance, metric_warehouse, rebuild, training
from flowguard.runtime import union_tagged
from flowguard.sources.metric_exports import read_export_folder
from flowguard.sources.store import TableStore

log = logging.getLogger(__name__)

PROGRESS_FOLDER = "progress"
_ROW_COUNTS_SCHEMA = "table_name string, row_count bigint"


class RejectedRunError(ValueError):
    """The current run's metric exports are missing or failed validation. Fix them and resume the run."""


def run_all(
    store: TableStore,
    capture_folder: str,
    run_id: int = 1,
    settings: BoostingSettings = FULL_SCHEDULE,
) -> DataFrame:
    """Load the captures, rebuild the warehouse, train the detectors and load their metrics.

    Each step ends by writing its tables' row counts, which also serve as its completion marker.
    Rerunning with the same ``run_id`` resumes from the first incomplete step.
    Returns the recorded counts: ``step``, ``table_name`` and ``row_count``.
    """
    steps = {
        "load_captures": lambda: _load_captures(store, capture_folder),
        "rebuild_warehouse": lambda: _rebuild_warehouse(store),
        "train_detectors": lambda: _train_detectors(store, run_id, settings),
        "load_metrics": lambda: _load_metrics(store, run_id),
    }
    progress = store.child(f"{PROGRESS_FOLDER}/run_id={run_id:d}")
    for name, step in steps.items():
        if progress.has(name):
            log.info("Run %d has already finished %s", run_id, name)
        else:
            progress.write(name, step())
    return union_tagged(
        {name: progress.read(name, _ROW_COUNTS_SCHEMA) for name in steps}, "step"
    )


def _load_captures(store: TableStore, folder: str) -> DataFrame:
    ingest.load_capture_folder(store, folder)
    table_names = (ingest.STAGING, ingest.QUARANTINE, ingest.LOAD_LOG)
    return _row_counts(
        {name: ingest.read_committed(store, name) for name in table_names}
    )


def _rebuild_warehouse(store: TableStore) -> DataFrame:
    rebuild.rebuild(store, ingest.read_committed(store))
    maintenance.ensure_report_classes(store)
    dimensions = {
        dimension.table: table
        for dimension, table in rebuild.read_dimensions(store).items()
    }
    flow_tables = {
        rebuild.FLAT_TABLE: store.read(rebuild.FLAT_TABLE),
        rebuild.FACT_TABLE: rebuild.read_facts(store, "record_id"),
    }
    return _row_counts({**dimensions, **flow_tables})


def _train_detectors(
    store: TableStore, run_id: int, settings: BoostingSettings
) -> DataFrame:
    flows = store.read(rebuild.FLAT_TABLE).withColumnRenamed("record_id", "flow_id")
    options = training.TrainingOptions(
        boosting=settings, listed_classes=maintenance.ensure_report_classes(store)
    )
    comparison = training.train_all(
        training.RunFolders.within(store, run_id), flows, options
    )
    return _row_counts(
        {
            "model_comparison": store.replace_partition(
                "model_comparison", "run_id", run_id, comparison
            )
        }
    )


def _load_metrics(store: TableStore, run_id: int) -> DataFrame:
    lines = read_export_folder(store.spark, store.path(training.EXPORTS_FOLDER))
    run_counts = metric_warehouse.load_all(
        store, lines, rebuild.read_labels(store)
    ).filter(F.col("run_id") == run_id)
    if run_counts.filter("loaded").isEmpty():
        raise RejectedRunError(
            f"Run {run_id} was not loaded; see {store.path(metric_warehouse.FILE_ERRORS)}."
        )
    return run_counts.select("table_name", "row_count")


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = {
        name: table.agg(F.count("*").alias("row_count"))
        for name, table in tables.items()
    }
    return union_tagged(counts, "table_name")
