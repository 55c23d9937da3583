"""Streaming jobs that detect attacks in incoming flows and track detector metrics as predictions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.detectors.cascade import CascadeModel
from flowguard.detectors.signatures import DEFAULT_THRESHOLDS, Thresholds, apply_rules
from flowguard.operators import evaluation
from flowguard.schema import BENIGN
from flowguard.sources.paths import escape_glob
from flowguard.sources.store import TableStore
from flowguard.sources.uploads import MAX_DISTINCT_HEADERS, read_uploads
from flowguard.streaming.sinks import UpsertTable, start, write_batch

ALERT_COUNTS = "alert_counts"
VERDICTS = "streamed_verdicts"
UPLOAD_VERDICTS = "upload_verdicts"
CONFUSION_COUNTS = "confusion_counts"
MODEL_METRICS = "model_metrics"

_TEST_KEY = ["run_id", "detector"]
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_alert_counts(
    flows: DataFrame,
    store: TableStore,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of signature alert counts by hour and label.

    No watermark is set, so late flows still count toward their event-time hour. State is at most seven rows per hour.
    """
    alerts = apply_rules(flows, thresholds).filter(F.col("predicted_label") != BENIGN)
    hour_start = F.expr(
        "timestampadd(HOUR, hour(flow_timestamp), CAST(to_date(flow_timestamp) AS timestamp_ntz))"
    )
    counts = alerts.groupBy(hour_start.alias("hour_start"), "predicted_label").agg(
        F.count("*").alias("alerts"),
        F.min("flow_timestamp").alias("first_seen"),
        F.max("flow_timestamp").alias("last_seen"),
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: store.write(ALERT_COUNTS, df)
    )
    return start(writer, store, "alert_counts", every)


def start_cascade_scoring(
    flows: DataFrame,
    model_store: TableStore,
    report_store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each flow with its verdict exactly once. Models are loaded at startup and never retrained."""
    writer = (
        CascadeModel.load(model_store)
        .score(flows)
        .writeStream.format("parquet")
        .option("path", report_store.path(VERDICTS))
    )
    return start(writer, report_store, "cascade_scoring", every)


def start_upload_scoring(
    input_dir: str,
    model_store: TableStore,
    report_store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Score each incoming CSV file exactly once, using its own header. ``input_dir`` may initially be empty."""
    spark = report_store.spark
    cascade = CascadeModel.load(model_store)

    def score_batch(files: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: Spark lists a batch's files twice if any file name looks like a glob pattern.
        if paths := sorted({escape_glob(path) for (path,) in files.collect()}):
            write_batch(
                report_store,
                UPLOAD_VERDICTS,
                batch_id,
                cascade.score(read_uploads(spark, paths)),
            )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("maxFilesPerTrigger", MAX_DISTINCT_HEADERS)
    )
    return start(
        reader.load(input_dir).select("path").writeStream.foreachBatch(score_batch),
        report_store,
        "upload_scoring",
        every,
    )


def read_upload_verdicts(report_store: TableStore) -> DataFrame:
    """Read the current output of :func:`start_upload_scoring`, merging the schemas of all uploads."""
    return report_store.spark.read.parquet(
        report_store.path(UPLOAD_VERDICTS), mergeSchema=True
    )


def start_model_metrics(
    predictions: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch's updated confusion matrix cells and the metrics of the affected (run, detector) pairs."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_cells = confusion_counts(store).upsert(batch_id, batch_df)
        cells = (
            confusion_counts(store)
            .current()
            .join(upserted_cells, _TEST_KEY, "left_semi")
        )
        model_metrics(store).upsert(batch_id, evaluation.summary(cells, _TEST_KEY))

    writer = (
        evaluation.confusion_cells(predictions, _TEST_KEY)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, store, "model_metrics", every)


def confusion_counts(store: TableStore) -> UpsertTable:
    return UpsertTable(
        store, CONFUSION_COUNTS, [*_TEST_KEY, "true_label", "predicted_label"]
    )


def model_metrics(store: TableStore) -> UpsertTable:
    return UpsertTable(store, MODEL_METRICS, _TEST_KEY)
