"""Queries that run the three-stage detection cascade on uploaded and holdout flows."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.detectors.cascade import (
    CascadeModel,
    summarise_predictions,
    compute_stage_accuracy,
)
from flowguard.plans import scoring
from flowguard.queries.common import holdout_flows, read_train_flows
from flowguard.runtime import checkpoint
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table, stream_table
from flowguard.streaming.detection import VERDICTS, start_cascade_scoring

_VERDICT_COLUMNS = (
    "flow_id",
    "upload_id",
    "rule_prediction",
    "stage",
    "anomaly_score",
    "final_prediction",
)


def score_uploads_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Score the uploads with saved models, write the full report and its preview, and return per-flow verdicts."""
    model_store, report_store = _prepare_cascade_stores(spark, folder)
    verdicts = scoring.score_flows(
        read_table(spark, folder, "upload_flows"), model_store, report_store
    )
    report_store.export_csv("preview.csv", scoring.preview(verdicts))
    return verdicts.select(*_VERDICT_COLUMNS)


def stream_cascade_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the uploads as a stream, appending each verdict exactly once. Results match batch scoring."""
    model_store, report_store = _prepare_cascade_stores(spark, folder)
    start_cascade_scoring(
        stream_table(spark, folder, "upload_flows"), model_store, report_store
    ).awaitTermination()
    return report_store.read(VERDICTS).select(*_VERDICT_COLUMNS)


def cascade_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return dashboard counts per upload: total flows, attacks and flows classified by each stage."""
    verdicts = CascadeModel.fit(read_train_flows(spark, folder)).score(
        read_table(spark, folder, "upload_flows")
    )
    checkpointed = checkpoint(verdicts.select("upload_id", "stage", "final_prediction"))
    return scoring.write_dashboard(TableStore.scratch(spark, "dashboard"), checkpointed)


def upload_traffic_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of each upload's flows by verdict and cascade stage."""
    return summarise_predictions(
        CascadeModel.fit(read_train_flows(spark, folder)).score(
            read_table(spark, folder, "upload_flows")
        )
    )


def cascade_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout accuracy by class and the cascade stage that made the final prediction."""
    return compute_stage_accuracy(
        CascadeModel.fit(read_train_flows(spark, folder)).score(
            holdout_flows(spark, folder)
        )
    )


def _prepare_cascade_stores(
    spark: SparkSession, folder: str
) -> tuple[TableStore, TableStore]:
    store = TableStore.scratch(spark, "cascade")
    CascadeModel.fit(read_train_flows(spark, folder)).save(store.child("models"))
    return store.child("models"), store.child("reports")
