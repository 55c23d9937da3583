"""Anomaly detector queries: scores, alert threshold and recall by class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.detectors.isolation_forest import (
    IsolationForest,
    anomaly_label,
    compute_anomaly_threshold,
    attack_share,
)
from flowguard.operators.anomaly_review import count_alarms_by_class
from flowguard.operators.preparation import RobustScaler
from flowguard.operators.split import TRAIN, stack_sides, with_split
from flowguard.plans import training
from flowguard.queries.common import holdout_flows, read_train_flows
from flowguard.runtime import checkpoint
from flowguard.sources.store import TableStore


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload an unsupervised isolation forest, then score each holdout flow."""
    store = TableStore.scratch(spark, "forest")
    test = holdout_flows(spark, folder)
    _fit_forest(read_train_flows(spark, folder)).save(store)
    scored = test.select(
        "flow_id",
        "binary_label",
        IsolationForest.load(store).score(test).alias("anomaly_score"),
    )
    return scored.withColumn("predicted_label", anomaly_label(F.col("anomaly_score")))


def anomaly_contamination_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label training and holdout flows, using the training set's attack ratio as the contamination rate."""
    train = read_train_flows(spark, folder)
    flows = stack_sides(train, holdout_flows(spark, folder))
    raw_score = _fit_forest(train).score(flows).alias("raw_score")
    (contamination,) = train.agg(attack_share()).first()
    scored = checkpoint(
        flows.select(
            "dataset",
            "flow_id",
            "binary_label",
            F.lit(contamination).alias("contamination"),
            raw_score,
        )
    )
    score = F.col("raw_score") - compute_anomaly_threshold(
        scored.filter(F.col("dataset") == TRAIN), contamination
    )
    return scored.withColumns(
        {"anomaly_score": score, "predicted_label": anomaly_label(score)}
    )


def anomaly_recall_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of holdout flows flagged as anomalous in each class."""
    forest = _fit_forest(read_train_flows(spark, folder))
    test = holdout_flows(spark, folder)
    return count_alarms_by_class(
        test.select("label", forest.score(test).alias("anomaly_score"))
    )


def run_anomaly_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Split the flows, fit the forest on the training set, score the test set, and export the evaluation."""
    run = training.RunFolders.within(TableStore.scratch(spark, "anomalies"))
    return training.run_anomaly_detector(
        run, with_split(read_train_flows(spark, folder), "binary_label")
    ).flows


def _fit_forest(train: DataFrame) -> IsolationForest:
    return IsolationForest.fit(train, RobustScaler.fit(train))
