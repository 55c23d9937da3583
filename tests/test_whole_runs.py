"""End-to-end tests for the CLI and the Python API."""

from pathlib import Path

import pandas as pd
import pytest

from flowguard import cli
from flowguard.plans import metric_warehouse, training
from flowguard.plans.end_to_end import RejectedRunError
from flowguard.queries import signatures
from flowguard.sources.tables import read_table
from tests.support import read_csv_parts, rows, stopping_at


def test_trains_single_detector_with_oversample_and_clean_balancing(
    store, small, capsys
):
    options = [
        "--detector",
        "classifier",
        "--balancing",
        "oversample_and_clean",
        "--short",
    ]
    cli.main(
        [
            "train",
            "--flows",
            f"{small}/typed_flows.parquet",
            "--store",
            store.root,
            *options,
        ]
    )
    assert "XGBoost" in capsys.readouterr().out
    exports = training.RunFolders.within(store).exports
    assert (
        read_csv_parts(exports.path("xgboost_metrics_summary.csv")).Accuracy.item()
        > 0.9
    )


def test_rules_are_tuned_on_train_split_and_applied_only_to_test_split(spark, small):
    flows_pdf = signatures.run_signature_detector(spark, small).toPandas()
    assert (flows_pdf.predicted_label.notna() == (flows_pdf.split == "test")).all()
    train_pdf = pd.read_parquet(f"{small}/typed_flows.parquet").merge(
        flows_pdf.flow_id[flows_pdf.split == "train"]
    )
    (thresholds,) = (
        flows_pdf.drop(columns=["flow_id", "label", "split", "predicted_label"])
        .drop_duplicates()
        .to_numpy()
    )
    expected = [
        train_pdf.flow_duration.quantile(0.05),
        train_pdf.flow_packets_s.quantile(0.95),
    ]
    assert sorted(thresholds) == pytest.approx(sorted(expected))


def test_run_all_builds_dashboard_tables_and_resumes_after_failure(
    store, tiny, tmp_path, job_log, capsys
):
    captures_dir = tmp_path / "captures"
    captures_dir.mkdir()
    for capture in pd.read_parquet(Path(tiny, "capture_files.parquet")).itertuples():
        (captures_dir / capture.source_file).write_text(capture.csv_text)
    command = ["run-all", str(captures_dir), "--store", store.root, "--rounds", "3"]
    with stopping_at(metric_warehouse.MODELS):
        cli.main(command)
    # Inject a second summary row to trigger a validation failure.
    extra_part_file = Path(
        store.path("exports/run_id=1/xgboost_metrics_summary.csv/part-surplus.csv")
    )
    extra_part_file.write_text("Model\nanother\n")
    with pytest.raises(RejectedRunError, match="metric_file_faults"):
        cli.main(command)
    extra_part_file.unlink()
    cli.main(command)
    assert job_log.text.count("Top ten inputs") == 1
    assert "already finished train_detectors" in job_log.text
    assert rows(store.read(metric_warehouse.MODEL_METRICS), "run_id", "model_id") == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    assert (
        store.read("fact_confusion_matrix_multiclass").count()
        == 2 * store.read("dim_label").count() ** 2
    )

    cli.main(
        [
            "score",
            str(captures_dir),
            store.path("reports"),
            "--store",
            store.root,
            "--tuned-rules",
        ]
    )
    assert "final_prediction" in capsys.readouterr().out


def test_cli_runs_predefined_query(store, tiny):
    cli.main(["query", "signatures.signature_rule_hits", tiny, "--store", store.root])
    assert store.read("results/signature_rule_hits").count() == 7
    with pytest.raises(SystemExit):
        cli.main(["query", "signatures.unknown", tiny, "--store", store.root])
