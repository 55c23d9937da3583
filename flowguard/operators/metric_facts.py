"""Dashboard fact and dimension tables, built from validated metric exports.

Multiclass and binary facts reference different class dimensions. They are built together with a
``grain`` column, then split by :class:`GrainTables` so that reports cannot aggregate across grains.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.functions.arrays import string_array
from flowguard.operators.metric_validation import OK, ValidatedExports
from flowguard.operators.ranking import with_row_numbers
from flowguard.runtime import (
    checkpoint,
    collect_bounded,
    local_frame,
    run_with_metrics,
    union_tagged,
)
from flowguard.schema import (
    ANOMALY,
    BINARY_LABEL_IDS,
    DETECTORS,
    REPORT_HEADINGS,
    SUMMARY_HEADINGS,
)
from flowguard.sources.metric_exports import (
    IMPORTANCE,
    MATRIX,
    REPORT,
    SCORES,
    SUMMARY,
    field,
)

ClassIds = Mapping[str, int]

_GRAIN_KEYS = {"multiclass": "label_id", "binary": "binary_label_id"}


class GrainTables(NamedTuple):
    """Facts stored in one table per grain. Each stored class id column is named by its prefix plus the grain's key."""

    name: str
    id_prefixes: Mapping[str, str]

    def table(self, grain: str) -> str:
        return f"{self.name}_{grain}"

    def split(self, facts: DataFrame) -> dict[str, DataFrame]:
        """Split ``facts`` into one DataFrame per grain, keyed by table name."""
        tables = {}
        for grain, key in _GRAIN_KEYS.items():
            stored_names = {
                name: prefix + key for name, prefix in self.id_prefixes.items()
            }
            grain_facts = facts.filter(F.col("grain") == grain).drop("grain")
            tables[self.table(grain)] = grain_facts.withColumnsRenamed(stored_names)
        return tables

    def combine(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Union the per-grain tables into one DataFrame, reversing :meth:`split`."""
        facts_by_grain = {}
        for grain, key in _GRAIN_KEYS.items():
            common_names = {
                prefix + key: name for name, prefix in self.id_prefixes.items()
            }
            facts_by_grain[grain] = tables[self.table(grain)].withColumnsRenamed(
                common_names
            )
        return union_tagged(facts_by_grain, "grain")


def get_class_ids(labels: DataFrame) -> dict[str, int]:
    """Read the class ids from the current label dimension. They follow no order, so they must be looked up."""
    return dict(collect_bounded(labels.select("label", "label_id"), "classes"))


def build_model_dimension(spark: SparkSession) -> DataFrame:
    rows = [
        (detector.model_id, detector.model_name, detector.task_type)
        for detector in DETECTORS
    ]
    return local_frame(
        spark, rows, "model_id int, model_name string, task_type string"
    ).coalesce(1)


def build_binary_label_dimension(spark: SparkSession) -> DataFrame:
    rows = [(label_id, label) for label, label_id in BINARY_LABEL_IDS.items()]
    return local_frame(
        spark, rows, "binary_label_id int, binary_label string"
    ).coalesce(1)


def build_feature_dimension(lines: DataFrame) -> DataFrame:
    """Return the distinct feature names from all importance files, with ids starting at 1."""
    names = (
        IMPORTANCE.among(lines)
        .select(field("Feature").alias("feature_name"))
        .distinct()
    )
    names, metrics = run_with_metrics(names, checkpoint)
    numbered = with_row_numbers(
        names, "feature_id", [], ["feature_name"], metrics["rows"]
    )
    return numbered.select("feature_id", "feature_name")


def build_model_metric_facts(lines: DataFrame) -> DataFrame:
    """Build one row per summary file. The model is identified by the file name, not the Model field."""
    return SUMMARY.among(lines).select(
        "run_id", _model_id(), *_parse_numeric_fields(SUMMARY_HEADINGS)
    )


def build_class_metric_facts(lines: DataFrame, class_ids: ClassIds) -> DataFrame:
    """Build one row per class in each classification report, covering both grains."""
    label = F.get("fields", 0)
    is_binary = F.col("file_name") == REPORT.file_name(ANOMALY)
    return REPORT.among(lines).select(
        "run_id",
        _model_id(),
        F.when(is_binary, _lookup_class_id(label, BINARY_LABEL_IDS))
        .otherwise(_lookup_class_id(label, class_ids))
        .alias("class_id"),
        F.when(is_binary, "binary").otherwise("multiclass").alias("grain"),
        *_parse_numeric_fields(REPORT_HEADINGS),
    )


def build_confusion_facts(lines: DataFrame, class_ids: ClassIds) -> DataFrame:
    """Build one row per confusion matrix cell, including zero counts.

    Multiclass counts are read from the matrix files; binary counts are aggregated from the anomaly scores.
    """
    cells = MATRIX.among(lines).select(
        "*", F.posexplode("fields").alias("position", "cell")
    )
    multiclass = cells.filter("position > 0").select(
        "run_id",
        _model_id(),
        _lookup_class_id(F.get("fields", 0), class_ids).alias("actual_id"),
        _lookup_class_id(F.get("header", "position"), class_ids).alias("predicted_id"),
        F.lit("multiclass").alias("grain"),
        F.col("cell").try_cast("bigint").alias("count_val"),
    )
    cell_structs = ", ".join(
        f"struct({actual}L AS actual_id, {predicted}L AS predicted_id,"
        f" count_if(actual_binary_label_id = {actual} AND predicted_binary_label_id = {predicted}) AS count_val)"
        for actual in BINARY_LABEL_IDS.values()
        for predicted in BINARY_LABEL_IDS.values()
    )
    binary_counts = (
        build_anomaly_score_facts(lines)
        .groupBy("run_id", "model_id")
        .agg(F.expr(f"array({cell_structs})").alias("cells"))
    )
    binary = binary_counts.select(
        "run_id", "model_id", F.inline("cells"), F.lit("binary").alias("grain")
    )
    return multiclass.unionByName(binary)


def with_binary_label_names(facts: DataFrame, binary_labels: DataFrame) -> DataFrame:
    """Denormalise label names into the binary confusion facts so that reports can filter on them without a join."""
    for join_key, label_column in (
        ("actual_binary_label_id", "true_label"),
        ("predicted_binary_label_id", "predicted_label"),
    ):
        facts = facts.join(
            F.broadcast(binary_labels.toDF(join_key, label_column)), join_key
        )
    return facts.selectExpr(
        "run_id", "true_label", "predicted_label", "count_val AS row_count"
    )


def build_anomaly_score_facts(lines: DataFrame) -> DataFrame:
    """Build one row per scored test flow, preserving duplicates."""
    return SCORES.among(lines).select(
        "run_id",
        _model_id(),
        _lookup_class_id(field("true_label"), BINARY_LABEL_IDS)
        .cast("int")
        .alias("actual_binary_label_id"),
        _lookup_class_id(field("predicted_label"), BINARY_LABEL_IDS)
        .cast("int")
        .alias("predicted_binary_label_id"),
        *_parse_numeric_fields({"anomaly_score": "anomaly_score"}),
    )


def build_feature_importance_facts(
    lines: DataFrame, features: DataFrame, max_file_lines: int
) -> DataFrame:
    """Rank feature importances per run, starting at 1, and join their ids from the stored ``features`` dimension."""
    importances = IMPORTANCE.among(lines).select(
        "run_id",
        _model_id(),
        field("Feature").alias("feature_name"),
        *_parse_numeric_fields({"importance_score": "Importance"}),
    )
    order_by = [F.desc("importance_score"), "feature_name"]
    ranked = with_row_numbers(
        importances, "rank_val", ["run_id"], order_by, max_file_lines
    )
    return ranked.join(features, "feature_name").select(
        "run_id",
        F.col("rank_val").cast("int"),
        "model_id",
        "feature_id",
        "importance_score",
    )


def support_totals(exports: ValidatedExports) -> DataFrame:
    """Reconcile test set sizes per run: report support against confusion counts for each model, and across models.

    A total is null if its source file failed validation.
    """
    cell_sum = "aggregate(slice(fields, 2, size(fields)), 0D, (total, cell) -> total + try_cast(cell AS double))"
    sample_count = F.when(REPORT.matches(), field("support").try_cast("double")).when(
        MATRIX.matches(), F.expr(cell_sum)
    )
    counts = exports.lines_of_ok_files().select(
        "run_id", "file_name", sample_count.otherwise(1.0).alias("amount")
    )
    initial_counts = exports.statuses().select(
        "run_id", "file_name", F.when(F.col("status") == OK, 0.0).alias("amount")
    )

    def sum_counts(file_filter: Column) -> Column:
        return F.round(F.sum(F.when(file_filter, F.col("amount")))).try_cast("bigint")

    totals = (
        counts.unionByName(initial_counts)
        .groupBy("run_id", _model_id())
        .agg(
            sum_counts(REPORT.matches()).alias("support_total"),
            sum_counts(MATRIX.matches() | SCORES.matches()).alias("confusion_total"),
        )
    )
    support = F.col("support_total")
    run_window = Window.partitionBy("run_id")
    all_present = F.count(support).over(run_window) == len(DETECTORS)
    all_equal = F.when(
        all_present, F.min(support).over(run_window) == F.max(support).over(run_window)
    )
    return totals.withColumns(
        {"totals_agree": support == F.col("confusion_total"), "models_agree": all_equal}
    )


def _model_id() -> Column:
    cases = " ".join(
        f"WHEN startswith(file_name, '{d.key}') THEN {d.model_id}" for d in DETECTORS
    )
    return F.expr(f"CASE {cases} END").alias("model_id")


def _lookup_class_id(label: Column, class_ids: ClassIds) -> Column:
    lookup = F.map_from_arrays(
        string_array(class_ids), F.lit(list(class_ids.values())).cast("array<bigint>")
    )
    return lookup[label]


def _parse_numeric_fields(headings: Mapping[str, str]) -> list[Column]:
    return [
        field(heading).try_cast("double").alias(name)
        for name, heading in headings.items()
    ]
