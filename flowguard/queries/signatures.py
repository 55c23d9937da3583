"""Queries that apply, tune and evaluate the signature rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.detectors import signatures
from flowguard.operators import evaluation
from flowguard.operators.split import with_split
from flowguard.plans import training
from flowguard.queries.common import holdout_flows, read_train_flows
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table


def signature_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching rule and predicted label for each uploaded flow, using the default thresholds."""
    predictions = signatures.apply_rules(read_table(spark, data_dir, "upload_flows"))
    return predictions.select("flow_id", "rule_no", "predicted_label")


def tune_signature_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the port scan and flood thresholds as exact percentiles of the training flows."""
    train_df = read_train_flows(spark, data_dir)
    thresholds = signatures.tune_thresholds(train_df)
    return train_df.agg(F.count("*").alias("flows"), *thresholds.tuned_columns())


def approx_signature_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the port scan and flood thresholds per capture session to monitor drift."""
    return signatures.compute_threshold_drift(
        read_train_flows(spark, data_dir), by=["source_day"]
    )


def tuned_signature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for the tuned rules on the holdout set."""
    predictions = signatures.apply_rules(
        holdout_flows(spark, data_dir),
        signatures.tune_thresholds(read_train_flows(spark, data_dir)),
    )
    return evaluation.class_scores(
        evaluation.confusion_cells(predictions.withColumnRenamed("label", "true_label"))
    )


def signature_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, first matches, correct predictions and false alarms for each rule."""
    return signatures.compute_rule_metrics(read_train_flows(spark, data_dir))


def run_signature_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flows, tune the rules on the training set, classify the test set and export the evaluation."""
    run_folders = training.RunFolders.within(TableStore.scratch(spark, "signatures"))
    return training.run_signatures(
        run_folders, with_split(read_train_flows(spark, data_dir))
    ).flows
