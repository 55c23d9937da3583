"""Queries that evaluate past runs from the prediction log, grouped by run and detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators import anomaly_review, evaluation
from flowguard.plans.exports import COMPARISON_FILE, export_matrices
from flowguard.runtime import checkpoint
from flowguard.schema import ANOMALY, BOOSTED, SUMMARY_HEADINGS
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table

_EVALUATION_KEY = ("run_id", "detector")


def confusion_matrix_long(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return a long-format confusion matrix per run and detector, including zero counts."""
    return _export_result(
        "confusion_matrices_long.csv",
        evaluation.long_matrix(
            _compute_confusion_cells(spark, folder), _EVALUATION_KEY
        ),
    )


def confusion_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return a wide-format confusion matrix per run and detector, for heat maps."""
    matrices = checkpoint(
        evaluation.wide_matrix(_compute_confusion_cells(spark, folder), _EVALUATION_KEY)
    )
    export_matrices(
        TableStore.scratch(spark, "evaluation"),
        "confusion_matrices.csv",
        matrices,
        _EVALUATION_KEY,
    )
    return matrices


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return precision, recall, F1 and support per run, detector and class, plus summary rows."""
    return _export_result(
        "class_reports.csv",
        evaluation.class_report(
            _compute_confusion_cells(spark, folder), _EVALUATION_KEY
        ),
    )


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the seven summary metrics and the task type per run and detector."""
    task = (
        F.when(F.col("detector") == ANOMALY.key, ANOMALY.task)
        .otherwise(BOOSTED.task)
        .alias("task")
    )
    summaries = evaluation.summary(
        _compute_confusion_cells(spark, folder), _EVALUATION_KEY
    )
    return _export_result(
        COMPARISON_FILE,
        summaries.select(*_EVALUATION_KEY, task, "test_rows", *SUMMARY_HEADINGS),
    )


def top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten test flows with the highest anomaly scores in each run."""
    anomalies = anomaly_review.get_top_anomalies(_read_anomaly_scores(spark, folder))
    return anomalies.select(
        "run_id",
        "severity_rank",
        "row_no",
        "true_label",
        "predicted_label",
        "anomaly_score",
    )


def contamination_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the anomaly detector's precision and recall at ten contamination rates for each run."""
    return anomaly_review.sweep_contamination(_read_anomaly_scores(spark, folder))


def _compute_confusion_cells(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_cells(
        read_table(spark, folder, "prediction_log"), _EVALUATION_KEY
    )


def _read_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_review.get_logged_scores(read_table(spark, folder, "prediction_log"))


def _export_result(file_name: str, result: DataFrame) -> DataFrame:
    result = checkpoint(result)
    TableStore.scratch(result.sparkSession, "evaluation").export_csv(file_name, result)
    return result
