"""Load metric exports from training runs into the dashboard tables.

Every load validates its files first, accepts or rejects each run as a whole, and overwrites its tables,
dimensions before facts. Reruns therefore cannot create duplicate rows or leave a run partially loaded.
The ``lines`` argument comes from a reader in :mod:`flowguard.sources.metric_exports`.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.arrays import string_array
from flowguard.operators import metric_facts as facts
from flowguard.operators.metric_validation import ValidatedExports
from flowguard.plans.rebuild import require_keys
from flowguard.plans.reporting import write_report
from flowguard.runtime import run_concurrently, union_tagged
from flowguard.sources.metric_exports import IMPORTANCE, MATRIX, REPORT, SCORES, SUMMARY
from flowguard.sources.store import TableStore

MODELS = "dim_model"
BINARY_LABELS = "dim_binary_label"
FEATURES = "dim_feature"
CLASS_METRICS = facts.GrainTables("fact_classification_metrics", {"class_id": ""})
CONFUSION = facts.GrainTables(
    "fact_confusion_matrix", {"actual_id": "actual_", "predicted_id": "predicted_"}
)
MODEL_METRICS = "fact_model_metrics"
IMPORTANCES = "fact_feature_importance"
ANOMALY_SCORES = "fact_anomaly_scores"
ANOMALY_CONFUSION = "fact_iso_confusion"
FILE_ERRORS = "metric_file_faults"
UNEQUAL_SUPPORT = "unequal_support"
DIFFERING_TOTALS = "differing_totals"

Tables = dict[str, DataFrame]


def load_all(store: TableStore, lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Load all seven fact tables, and return the ``loaded`` flag and ``row_count`` per run and table."""
    class_ids = facts.get_class_ids(labels)
    exports = ValidatedExports.check(lines, class_ids, two_sided=True)
    accepted_lines = exports.lines_of_accepted_runs()
    models, binary_labels, features = run_concurrently(
        store.spark,
        lambda: store.write(MODELS, facts.build_model_dimension(store.spark)),
        lambda: store.write(
            BINARY_LABELS, facts.build_binary_label_dimension(store.spark)
        ),
        lambda: _replace_features(store, accepted_lines),
    )
    fact_tables = {
        **CLASS_METRICS.split(
            facts.build_class_metric_facts(accepted_lines, class_ids)
        ),
        **CONFUSION.split(facts.build_confusion_facts(accepted_lines, class_ids)),
        MODEL_METRICS: facts.build_model_metric_facts(accepted_lines),
        IMPORTANCES: facts.build_feature_importance_facts(
            accepted_lines, features, exports.longest_file
        ),
        ANOMALY_SCORES: facts.build_anomaly_score_facts(accepted_lines),
    }
    written = _write(store, exports, fact_tables)
    anomaly_confusion = facts.with_binary_label_names(
        written[CONFUSION.table("binary")], binary_labels
    )
    run_concurrently(
        store.spark,
        lambda: _require_referential_integrity(
            written, [models, binary_labels, features, labels.select("label_id")]
        ),
        lambda: store.write(ANOMALY_CONFUSION, anomaly_confusion),
    )
    return _count_rows_per_run(exports.runs, written)


def load_class_metrics(
    store: TableStore, lines: DataFrame, labels: DataFrame
) -> DataFrame:
    """Load only the classification reports, and return the facts at both grains."""
    class_ids = facts.get_class_ids(labels)
    exports = ValidatedExports.check(lines, class_ids, [REPORT])
    fact_tables = CLASS_METRICS.split(
        facts.build_class_metric_facts(exports.lines_of_accepted_runs(), class_ids)
    )
    written = CLASS_METRICS.combine(_write(store, exports, fact_tables))

    totals = written.groupBy("run_id", "model_id").agg(
        F.round(F.sum("support")).alias("total")
    )
    ranges = totals.groupBy("run_id").agg(
        F.min("total").alias("fewest"), F.max("total").alias("most")
    )
    mismatches = ranges.filter("fewest < most")
    write_report(
        store,
        UNEQUAL_SUPPORT,
        "Support totals differ between models",
        mismatches,
        logging.WARNING,
    )
    return written


def load_confusion(store: TableStore, lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Load only the confusion matrix counts, and return the facts at both grains."""
    class_ids = facts.get_class_ids(labels)
    exports = ValidatedExports.check(lines, class_ids, [MATRIX, SCORES], two_sided=True)
    fact_tables = CONFUSION.split(
        facts.build_confusion_facts(exports.lines_of_accepted_runs(), class_ids)
    )
    written = CONFUSION.combine(_write(store, exports, fact_tables))

    totals = written.groupBy("run_id", "model_id").agg(
        F.sum("count_val").alias("total")
    )
    write_report(store, "confusion_totals", "Confusion total", totals)
    return written


def load_model_metrics(store: TableStore, lines: DataFrame) -> DataFrame:
    """Load only the summaries, and return the facts with model name and task type."""
    exports = ValidatedExports.check(lines, layouts=[SUMMARY])
    models = store.write(MODELS, facts.build_model_dimension(store.spark))
    metrics = facts.build_model_metric_facts(exports.lines_of_accepted_runs())
    return _write(store, exports, {MODEL_METRICS: metrics})[MODEL_METRICS].join(
        F.broadcast(models), "model_id"
    )


def load_feature_importances(store: TableStore, lines: DataFrame) -> DataFrame:
    """Load only the feature dimension and importances, and return the facts with feature names."""
    exports = ValidatedExports.check(lines, layouts=[IMPORTANCE])
    accepted_lines = exports.lines_of_accepted_runs()
    features = _replace_features(store, accepted_lines)
    importances = facts.build_feature_importance_facts(
        accepted_lines, features, exports.longest_file
    )
    return _write(store, exports, {IMPORTANCES: importances})[IMPORTANCES].join(
        features, "feature_id"
    )


def load_anomaly_scores(store: TableStore, lines: DataFrame) -> DataFrame:
    """Load only the per-flow anomaly scores, and return the facts."""
    exports = ValidatedExports.check(lines, layouts=[SCORES])
    store.write(BINARY_LABELS, facts.build_binary_label_dimension(store.spark))
    scores = facts.build_anomaly_score_facts(exports.lines_of_accepted_runs())
    return _write(store, exports, {ANOMALY_SCORES: scores})[ANOMALY_SCORES]


def check_totals(store: TableStore, lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare test set sizes within each run. Mismatches only warn, as models may use different test sets."""
    exports = ValidatedExports.check(
        lines, facts.get_class_ids(labels), [REPORT, MATRIX, SCORES]
    )
    totals = store.write("support_totals", facts.support_totals(exports))
    mismatches = totals.filter("NOT totals_agree OR NOT models_agree")
    write_report(store, DIFFERING_TOTALS, "Totals differ", mismatches, logging.WARNING)
    return totals


def report_file_errors(store: TableStore, exports: ValidatedExports) -> DataFrame:
    """Write file validation errors to a table, log them as warnings, and return the table."""
    return write_report(
        store, FILE_ERRORS, "Rejected", exports.faults(), logging.WARNING
    )


def _write(store: TableStore, exports: ValidatedExports, tables: Tables) -> Tables:
    written, _ = run_concurrently(
        store.spark,
        lambda: store.write_all(tables),
        lambda: report_file_errors(store, exports),
    )
    return written


def _replace_features(store: TableStore, accepted_lines: DataFrame) -> DataFrame:
    """Rebuild the feature dimension. Ids are reassigned, so truncate the old facts first to avoid stale references."""
    features = facts.build_feature_dimension(accepted_lines)
    if store.has(IMPORTANCES):
        store.write(
            IMPORTANCES, store.spark.createDataFrame([], store.read(IMPORTANCES).schema)
        )
    return store.write(FEATURES, features)


def _require_referential_integrity(tables: Tables, dimensions: list[DataFrame]) -> None:
    """Require every foreign key in the fact tables to match a dimension row.

    A dimension's key is its first column. Foreign keys use the same name, optionally prefixed
    with ``actual_`` or ``predicted_``.
    """
    all_facts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tables.values()
    )
    ids = {
        dimension.columns[0]: dimension.select(dimension.columns[0])
        for dimension in dimensions
    }
    keys = {
        name: name.removeprefix("actual_").removeprefix("predicted_")
        for name in all_facts.columns
    }
    require_keys(
        "the metric facts",
        all_facts,
        {name: ids[key] for name, key in keys.items() if key in ids},
    )


def _count_rows_per_run(runs: DataFrame, tables: Tables) -> DataFrame:
    rows = union_tagged(
        {name: table.select("run_id") for name, table in tables.items()}, "table_name"
    )
    counts = rows.groupBy("run_id", "table_name").agg(F.count("*").alias("row_count"))
    table_name = F.explode(string_array(tables)).alias("table_name")
    expected = runs.select("run_id", table_name, F.col("accepted").alias("loaded"))
    return expected.join(counts, ["run_id", "table_name"], "left").fillna(
        {"row_count": 0}
    )
