"""Tests for validating and loading metric exports. The files and their errors are synthetic."""

import pytest

from flowguard.operators.metric_validation import ValidatedExports
from flowguard.plans import metric_warehouse
from flowguard.runtime import local_frame
from flowguard.schema import SUMMARY_HEADINGS
from flowguard.sources.metric_exports import (
    MATRIX,
    REPORT,
    SUMMARY,
    read_export_folder,
    read_export_table,
)
from flowguard.sources.tables import read_table
from tests.support import get_physical_plan, rows, stopping_at

SUMMARY_TEXT = f"Model,{','.join(SUMMARY_HEADINGS.values())}\nm{',0.5' * 7}\n"
REPORT_TEXT = (
    ",precision,recall,f1-score,support\nBENIGN,1,1,1,1\nBot,1,1,1,1.0\naccuracy,1\n"
)
MATRIX_TEXT = ",Bot,BENIGN\r\nBENIGN,0,1\r\n\r\nBot,1,0"
SCORES_TEXT = "anomaly_score,extra,predicted_label,true_label\n-0.1,,BENIGN,BENIGN\n1e-2,,ATTACK,ATTACK\n"
VALID_RUN_FILES = {
    **dict.fromkeys(SUMMARY.file_names, SUMMARY_TEXT),
    **dict.fromkeys(REPORT.file_names, REPORT_TEXT),
    **dict.fromkeys(MATRIX.file_names, MATRIX_TEXT),
    "isolation_forest_classification_report.csv": REPORT_TEXT.replace("Bot", "ATTACK"),
    "xgboost_feature_importance.csv": "Feature,Importance\nb,0.5\na,0.5\n",
    "isolation_forest_anomaly_scores.csv": SCORES_TEXT,
}
INVALID_FILE_CASES = [
    ("xgboost_metrics_summary.csv", None, "missing", None),
    (
        "xgboost_metrics_summary.csv",
        SUMMARY_TEXT.replace("F1_Macro", "f1"),
        "bad_columns",
        "F1_Macro",
    ),
    (
        "xgboost_metrics_summary.csv",
        SUMMARY_TEXT + SUMMARY_TEXT.split()[1],
        "bad_shape",
        None,
    ),
    (
        "xgboost_metrics_summary.csv",
        SUMMARY_TEXT.replace("m,0.5", "m, 0.5"),
        "bad_number",
        None,
    ),
    (
        "xgboost_classification_report.csv",
        REPORT_TEXT.replace("Bot,1", "bot,x"),
        "unknown_class",
        "bot",
    ),
    (
        "xgboost_classification_report.csv",
        REPORT_TEXT.replace("Bot", "BENIGN"),
        "bad_shape",
        None,
    ),
    ("xgboost_classification_report.csv", REPORT_TEXT + "Other,1", "bad_columns", None),
    ("xgboost_confusion_matrix.csv", "", "bad_columns", None),
    (
        "xgboost_confusion_matrix.csv",
        MATRIX_TEXT.replace(",Bot", ",DDoS"),
        "unknown_class",
        "DDoS",
    ),
    (
        "xgboost_confusion_matrix.csv",
        MATRIX_TEXT.replace(",Bot", ",BENIGN"),
        "bad_shape",
        None,
    ),
    ("xgboost_confusion_matrix.csv", MATRIX_TEXT + ".0", "bad_number", None),
    (
        "xgboost_feature_importance.csv",
        "Feature,Importance\na,1e999",
        "bad_number",
        None,
    ),
    (
        "isolation_forest_anomaly_scores.csv",
        SCORES_TEXT + "0,,Bot,BENIGN",
        "unknown_class",
        "Bot",
    ),
    (
        "isolation_forest_anomaly_scores.csv",
        SCORES_TEXT.replace("ATTACK,", "BENIGN,"),
        "one_sided",
        None,
    ),
]


@pytest.fixture
def labels(spark):
    return local_frame(
        spark, [(9, "BENIGN"), (3, "Bot")], "label_id bigint, label string"
    )


def read_export_lines(spark, *runs):
    files = [
        (run_id, name, text)
        for run_id, run in enumerate(runs)
        for name, text in run.items()
        if text is not None
    ]
    return read_export_table(
        local_frame(spark, files, "run_id bigint, file_name string, csv_text string")
    )


def test_validation_errors_report_status_and_detail(spark):
    lines_df = read_export_lines(
        spark,
        *({**VALID_RUN_FILES, name: text} for name, text, _, _ in INVALID_FILE_CASES),
        {**VALID_RUN_FILES, "notes.csv": "x"},
    )
    errors_df = ValidatedExports.check(
        lines_df, ["BENIGN", "Bot"], two_sided=True
    ).faults()
    assert rows(errors_df) == [
        (run_id, name, status, detail)
        for run_id, (name, _, status, detail) in enumerate(INVALID_FILE_CASES)
    ]


def test_rerun_recovers_interrupted_load(spark, store, labels, job_log):
    lines_df = read_export_lines(
        spark,
        VALID_RUN_FILES,
        {**VALID_RUN_FILES, "rulebased_confusion_matrix.csv": None},
    )
    with stopping_at(metric_warehouse.MODEL_METRICS):
        metric_warehouse.load_all(store, lines_df, labels)
    load_summary_df = metric_warehouse.load_all(store, lines_df, labels)
    assert rows(load_summary_df.groupBy("run_id", "loaded").sum("row_count")) == [
        (0, True, 25),
        (1, False, 0),
    ]
    assert rows(
        store.read("fact_confusion_matrix_multiclass").filter(
            "model_id = 3 AND count_val > 0"
        )
    ) == [
        (0, 3, 3, 3, 1),
        (0, 3, 9, 9, 1),
    ]
    assert rows(
        store.read("fact_iso_confusion").filter("row_count = 0"), "true_label"
    ) == [("ATTACK",), ("BENIGN",)]
    assert rows(store.read("dim_binary_label")) == [(1, "BENIGN"), (2, "ATTACK")]
    assert (
        "run_id=1, file_name='rulebased_confusion_matrix.csv', status='missing'"
        in job_log.text
    )


def test_stale_importances_never_reference_rebuilt_feature_dimension(spark, store):
    metric_warehouse.load_feature_importances(
        store, read_export_lines(spark, VALID_RUN_FILES)
    )
    with stopping_at(metric_warehouse.FEATURES):
        metric_warehouse.load_feature_importances(
            store, read_export_lines(spark, VALID_RUN_FILES)
        )
    assert store.read(metric_warehouse.IMPORTANCES).isEmpty()


def test_load_without_valid_runs_writes_empty_tables(spark, store, labels):
    load_summary_df = metric_warehouse.load_all(
        store, read_export_lines(spark, {"notes.csv": "x"}), labels
    )
    assert rows(load_summary_df, "loaded", "row_count") == [(False, 0)] * 7


def test_loads_single_files_and_part_file_directories(
    spark, store, labels, tmp_path, job_log
):
    run_dir = tmp_path / "exports" / "run_id=5"
    for name, text in VALID_RUN_FILES.items():
        for path in (
            [run_dir / name / f"part-{i}.csv" for i in range(2)]
            if "scores" in name
            else [run_dir / name]
        ):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text)
    totals_df = metric_warehouse.check_totals(
        store, read_export_folder(spark, str(run_dir.parent)), labels
    )
    assert rows(totals_df) == [
        (5, 1, 2, 2, True, True),
        (5, 2, 2, 4, False, True),
        (5, 3, 2, 2, True, True),
    ]
    assert "Totals differ: run_id=5, model_id=2" in job_log.text


def test_all_runs_with_mismatched_totals_are_stored_and_logged(
    spark, store, labels, job_log
):
    files = {
        **VALID_RUN_FILES,
        "xgboost_classification_report.csv": REPORT_TEXT.replace("1.0", "5"),
    }
    exports = [
        (run_id, name, text) for run_id in range(150) for name, text in files.items()
    ]
    lines_df = read_export_table(
        local_frame(spark, exports, "run_id bigint, file_name string, csv_text string")
    )
    metric_warehouse.check_totals(store, lines_df, labels)
    metric_warehouse.load_class_metrics(store, lines_df, labels)
    log_prefixes = {
        "differing_totals": "Totals differ",
        "unequal_support": "Support totals differ between models",
    }
    for table, prefix in log_prefixes.items():
        assert all(
            f"{prefix}: run_id={run_id}," in job_log.text for run_id in range(150)
        )
        assert store.read(table).select("run_id").distinct().count() == 150


def test_files_are_parsed_once_and_partitions_are_pruned_by_layout(spark, tiny):
    lines_df = read_export_table(read_table(spark, tiny, "metric_files"))
    assert not any("metric_files" in path for path in lines_df.inputFiles())
    assert "PartitionFilters: [isnotnull(layout" in get_physical_plan(
        SUMMARY.among(lines_df)
    )
