"""Queries that validate metric exports from training runs and load them into the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import star
from flowguard.operators.metric_facts import get_class_ids
from flowguard.operators.metric_validation import ValidatedExports
from flowguard.plans import metric_warehouse
from flowguard.queries.common import read_stored_dimension
from flowguard.schema import REPORT_HEADINGS, SUMMARY_HEADINGS
from flowguard.sources.metric_exports import (
    IMPORTANCE,
    LAYOUTS,
    MATRIX,
    REPORT,
    SCORES,
    SUMMARY,
    ExportLayout,
    read_export_table,
)
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table


def validate_metric_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each run's ten exports, write and log the error details, and return the status of each file."""
    exports = _validate_exports(spark, folder)
    metric_warehouse.report_file_errors(_create_scratch_store(spark), exports)
    return exports.statuses().select("run_id", "file_name", "status")


def metric_file_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation errors for each failed export, including missing columns and unknown class names."""
    return metric_warehouse.report_file_errors(
        _create_scratch_store(spark), _validate_exports(spark, folder)
    )


def support_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that support totals agree across each run's three models and match their confusion matrix totals."""
    lines = _read_export_lines(spark, folder, REPORT, MATRIX, SCORES)
    return metric_warehouse.check_totals(
        _create_scratch_store(spark), lines, _read_labels(spark, folder)
    )


def build_class_metric_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build per-class metric facts for runs whose three classification reports are valid."""
    facts = metric_warehouse.load_class_metrics(
        _create_scratch_store(spark),
        _read_export_lines(spark, folder, REPORT),
        _read_labels(spark, folder),
    )
    return facts.select("run_id", "model_id", "class_id", "grain", *REPORT_HEADINGS)


def build_confusion_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build confusion matrix facts for runs whose matrices and anomaly scores are valid."""
    lines = _read_export_lines(spark, folder, MATRIX, SCORES)
    facts = metric_warehouse.load_confusion(
        _create_scratch_store(spark), lines, _read_labels(spark, folder)
    )
    return facts.select(
        "run_id", "model_id", "actual_id", "predicted_id", "grain", "count_val"
    )


def load_model_metric_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load model-level metric facts for runs whose three summaries are valid."""
    facts = metric_warehouse.load_model_metrics(
        _create_scratch_store(spark), _read_export_lines(spark, folder, SUMMARY)
    )
    return facts.select(
        "run_id", "model_id", "model_name", "task_type", *SUMMARY_HEADINGS
    )


def load_feature_importance_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load each run's ranked feature importances, keyed by a shared feature dimension."""
    facts = metric_warehouse.load_feature_importances(
        _create_scratch_store(spark), _read_export_lines(spark, folder, IMPORTANCE)
    )
    return facts.select(
        "run_id",
        "rank_val",
        "model_id",
        "feature_id",
        "feature_name",
        "importance_score",
    )


def load_anomaly_score_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load per-flow anomaly scores, with labels mapped to IDs."""
    return metric_warehouse.load_anomaly_scores(
        _create_scratch_store(spark), _read_export_lines(spark, folder, SCORES)
    )


def load_metric_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all seven fact tables and return row counts per run and table."""
    return metric_warehouse.load_all(
        _create_scratch_store(spark),
        _read_export_lines(spark, folder, *LAYOUTS),
        _read_labels(spark, folder),
    )


def _validate_exports(spark: SparkSession, folder: str) -> ValidatedExports:
    return ValidatedExports.check(
        _read_export_lines(spark, folder, *LAYOUTS),
        get_class_ids(_read_labels(spark, folder)),
    )


def _read_export_lines(
    spark: SparkSession, folder: str, *layouts: ExportLayout
) -> DataFrame:
    return read_export_table(read_table(spark, folder, "metric_files"), layouts)


def _read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_stored_dimension(spark, folder, star.LABEL)


def _create_scratch_store(spark: SparkSession) -> TableStore:
    return TableStore.scratch(spark, "metrics")
