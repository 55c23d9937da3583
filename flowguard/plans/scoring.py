"""Score uploaded flows with saved models and write reports for analysts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.detectors.cascade import PREDICTION_COLUMNS, CascadeModel, upload_summary
from flowguard.detectors.signatures import DEFAULT_THRESHOLDS, Thresholds
from flowguard.functions.parsing import quoted
from flowguard.sources.store import TableStore
from flowguard.sources.uploads import read_uploads

REPORT_FILE = "verdict_report.csv"
PREVIEW_ROWS = 1_000


def score_csv(
    path: str, models: TableStore, reports: TableStore, use_tuned_rules: bool = False
) -> DataFrame:
    """Score a CSV file or a folder of CSVs with arbitrary headers, write all reports and return the preview."""
    predictions = score_flows(
        read_uploads(models.spark, path), models, reports, use_tuned_rules
    )
    write_dashboard(reports, predictions)
    return preview(predictions)


def score_flows(
    flows: DataFrame,
    models: TableStore,
    reports: TableStore,
    use_tuned_rules: bool = False,
) -> DataFrame:
    """Score flows, write all input columns and predictions as a table and as CSV, and return the table.

    The rules use the thresholds saved during training if ``use_tuned_rules`` is set, and the defaults otherwise.
    """
    thresholds = Thresholds.load(models) if use_tuned_rules else DEFAULT_THRESHOLDS
    predictions = reports.write(
        "verdicts", CascadeModel.load(models).score(flows, thresholds)
    )
    reports.export_csv(REPORT_FILE, predictions)
    return predictions


def preview(predictions: DataFrame, max_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``max_rows`` rows of a report, with the prediction columns first."""
    other_columns = [
        quoted(name) for name in predictions.columns if name not in PREDICTION_COLUMNS
    ]
    return predictions.select(*PREDICTION_COLUMNS, *other_columns).limit(max_rows)


def write_dashboard(reports: TableStore, predictions: DataFrame) -> DataFrame:
    """Write each upload's summary metrics and flow counts by prediction and by stage, and return the summary.

    ``predictions`` is scanned three times, so it should be materialized first.
    """
    flow_count = F.count("*").alias("flows")
    tables = {
        "upload_summary": upload_summary(predictions),
        "flows_by_prediction": predictions.groupBy("upload_id", "final_prediction").agg(
            flow_count
        ),
        "flows_by_stage": predictions.groupBy("upload_id", "stage").agg(flow_count),
    }
    return reports.write_all(tables)["upload_summary"]
