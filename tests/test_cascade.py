"""Tests for batch and streaming cascade scoring of uploads. The uploaded files are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest

from flowguard.detectors.cascade import PREDICTION_COLUMNS, CascadeModel
from flowguard.operators.preparation import OneHotEncoder
from flowguard.plans import scoring
from flowguard.queries import cascade
from flowguard.queries.common import read_train_flows
from flowguard.queries.signatures_sql import SIGNATURE_VERDICTS
from flowguard.sources.artifacts import MissingArtifactError
from flowguard.sources.csv_files import read_export
from flowguard.sources.paths import escape_glob
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table
from flowguard.sources.uploads import read_uploads, stream_uploads
from flowguard.streaming.detection import (
    VERDICTS,
    read_upload_verdicts,
    start_cascade_scoring,
    start_upload_scoring,
)
from tests.support import get_physical_plan, read_csv_parts, rows, run_sql

UPLOAD_CSV = (
    "ticket.no, Destination Port,Protocol, Timestamp, Flow Duration,Flow Bytes/s,note\r\n"
    '1,53,17,4/3/2024 9:15,900,Infinity,"two\r\nlines, ""quoted"""\r\n'
    "2,53,17,2024-03-04 09:15:00,900,NaN,\r\n"
    "3,n/a,,never,900,,\r\n"
)


@pytest.fixture(scope="module")
def models(spark, tiny, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("models")))
    CascadeModel.fit(read_train_flows(spark, tiny)).save(store)
    return store


@pytest.fixture(scope="module")
def verdicts(spark, small):
    return cascade.score_uploads_cascade(spark, small)


def test_flows_are_routed_to_correct_stage(small, verdicts):
    flows_pdf = verdicts.toPandas().merge(
        run_sql(small, SIGNATURE_VERDICTS).to_pandas(), on="flow_id", how="outer"
    )
    flows_by_stage = dict(list(flows_pdf.groupby("stage")))
    assert (flows_pdf.rule_prediction == flows_pdf.predicted_label).all()
    assert (
        (flows_pdf.stage == "Rule-Based") == (flows_pdf.rule_prediction != "BENIGN")
    ).all()
    assert (flows_pdf.anomaly_score.isna() == (flows_pdf.stage == "Rule-Based")).all()
    assert ((flows_pdf.anomaly_score > 0) == (flows_pdf.stage == "XGBoost")).all()
    assert (
        flows_by_stage["Rule-Based"].final_prediction
        == flows_by_stage["Rule-Based"].rule_prediction
    ).all()
    assert set(flows_by_stage["Isolation Forest"].final_prediction) == {"BENIGN"}
    assert set(flows_by_stage["XGBoost"].final_prediction) > {"BENIGN"}


def test_streaming_verdicts_match_batch(spark, small, verdicts):
    assert rows(cascade.stream_cascade_scoring(spark, small)) == rows(verdicts)


def test_dashboard_counts_match_verdicts(spark, small, verdicts):
    expected_df = (
        verdicts.groupBy("upload_id")
        .pivot("stage", ["Rule-Based", "Isolation Forest", "XGBoost"])
        .count()
        .fillna(0)
    )
    dashboard_df = cascade.cascade_dashboard(spark, small)
    assert rows(dashboard_df.drop("total_flows", "attacks_detected")) == rows(
        expected_df
    )
    attack_count = verdicts.where("final_prediction <> 'BENIGN'").count()
    assert rows(dashboard_df.groupBy().sum("total_flows", "attacks_detected")) == [
        (verdicts.count(), attack_count)
    ]


def test_traffic_composition_matches_verdict_proportions_per_upload(
    spark, small, verdicts
):
    group_keys = ["upload_id", "stage", "final_prediction"]
    shares = (
        cascade.upload_traffic_composition(spark, small)
        .toPandas()
        .set_index(group_keys)
        .share
    )
    expected = (
        verdicts.toPandas()[group_keys]
        .groupby("upload_id")
        .value_counts(normalize=True)
    )
    assert shares.to_dict() == pytest.approx(expected.to_dict())


def test_classifier_accuracy_exceeds_80_percent_on_held_out_flows(spark, small):
    totals = cascade.cascade_evaluation(spark, small).toPandas().sum(numeric_only=True)
    assert (
        totals.blocked_by_rules + totals.cleared_by_screen + totals.sent_to_classifier
        == totals.flows
    )
    assert totals.classifier_correct > 0.8 * totals.sent_to_classifier


def test_scoring_uses_single_scan_without_shuffle(spark, tiny, models):
    plan = get_physical_plan(
        CascadeModel.load(models).score(read_table(spark, tiny, "upload_flows"))
    )
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 2, 0)


def test_scores_csv_with_missing_columns_and_invalid_values(
    spark, store, models, tmp_path
):
    (tmp_path / "upload.csv").write_bytes(UPLOAD_CSV.encode())
    preview_df = scoring.score_csv(str(tmp_path / "upload.csv"), models, store)
    assert preview_df.columns[:5] == [*PREDICTION_COLUMNS, "ticket.no"]
    expected_timestamp = datetime(2024, 3, 4, 9, 15)
    assert rows(preview_df, "`ticket.no`", "rule_prediction", "flow_timestamp") == [
        ("1", "DoS Hulk", expected_timestamp),
        ("2", "BENIGN", expected_timestamp),
        ("3", "BENIGN", None),
    ]
    assert preview_df.where("final_prediction IS NULL").isEmpty()
    assert rows(store.read("upload_summary"), "upload_id", "total_flows") == [
        ("upload.csv", 3)
    ]
    report_df = read_export(
        spark, store.path(scoring.REPORT_FILE), store.read("verdicts").schema
    )
    assert rows(report_df, "note", "stage") == rows(preview_df, "note", "stage")


def test_pandas_csv_verdicts_match_source_table(spark, small, models, tmp_path):
    pd.read_parquet(f"{small}/upload_flows.parquet").to_csv(
        tmp_path / "upload.csv", index=False
    )
    source_dfs = (
        read_uploads(spark, str(tmp_path / "upload.csv")),
        read_table(spark, small, "upload_flows"),
    )
    compare_cols = [
        "flow_id",
        "destination_port",
        "flow_timestamp",
        "analyst_note",
        *PREDICTION_COLUMNS,
    ]
    csv_df, table_df = (
        CascadeModel.load(models).score(df).select(compare_cols) for df in source_dfs
    )
    assert rows(csv_df.withColumn("flow_id", csv_df.flow_id.cast("bigint"))) == rows(
        table_df.replace("", None)
    )


def test_incoming_files_are_scored_exactly_once_across_restarts(
    spark, store, models, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        (input_dir / name).write_bytes(UPLOAD_CSV.encode())
        start_cascade_scoring(
            stream_uploads(spark, str(input_dir)), models, store
        ).awaitTermination()
    assert store.read(VERDICTS).count() == 6


def test_mixed_header_files_score_identically_per_file_in_batch_and_streaming(
    spark, store, models, tmp_path
):
    input_dir = tmp_path / "inbox"
    model = CascadeModel.load(models)
    input_dir.mkdir()
    start_upload_scoring(str(input_dir), models, store).awaitTermination()
    files = {
        "first [1] + 5%.csv": UPLOAD_CSV,
        "second.csv": "\nNote,hour_of_day,Total Fwd Packets,flow_bytes_s\nx,23,9000,5\ny,,1,5\n",
        "blank.csv": "",
        "third.csv": "\N{BYTE ORDER MARK}idle_max,flow_duration,upload_id\n9e9,700,batch 7\n",
    }
    compare_cols, per_file_rows = ["upload_id", *PREDICTION_COLUMNS], []
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
        per_file_rows += rows(
            model.score(read_uploads(spark, escape_glob(str(input_dir / name)))),
            *compare_cols,
        )
        if not name.startswith("first"):
            start_upload_scoring(str(input_dir), models, store).awaitTermination()

    batch_df = model.score(read_uploads(spark, str(input_dir)))
    streamed_df = read_upload_verdicts(store)
    assert (
        Counter(rows(batch_df, *compare_cols))
        == Counter(rows(streamed_df, *compare_cols))
        == Counter(per_file_rows)
    )
    assert Counter(row[0] for row in per_file_rows) == {
        "first [1] + 5%.csv": 3,
        "second.csv": 2,
        "batch 7": 1,
    }
    assert rows(batch_df.where("note = 'x'"), "`ticket.no`", "flow_duration") == [
        (None, 0.0)
    ]


def test_duplicate_and_colliding_column_names_preserve_all_values(
    store, models, tmp_path, job_log
):
    header = " Fwd Header Length,Stage,, Fwd Header Length,anomaly_score,input_stage,probabilities"
    (tmp_path / "upload.csv").write_text(f"{header}\n40,a,b,41,c,d,e\n")
    (row,) = scoring.score_csv(str(tmp_path / "upload.csv"), models, store).collect()
    assert row[4:] == (40.0, "a", "b", "41", "c", "d", "e", "upload.csv")
    assert (row.fwd_header_length, row.input_Stage_2, row.stage) == (
        40.0,
        "a",
        "Rule-Based",
    )
    assert (
        "count as 0: ['source_port'," in job_log.text
        and "'fwd_header_length'" not in job_log.text
    )


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_large_upload_is_scored_by_multiple_tasks_and_only_preview_is_truncated(
    store, models, tmp_path, note
):
    (tmp_path / "long.csv").write_text(
        "flow_duration,note\n" + "".join(f"{n},{note}\n" for n in range(1_500))
    )
    assert scoring.score_csv(str(tmp_path / "long.csv"), models, store).count() == 1_000
    assert sorted(
        read_csv_parts(store.path(scoring.REPORT_FILE)).flow_duration
    ) == list(range(1_500))
    assert len(store.read("verdicts").inputFiles()) > 1


def test_rejects_missing_and_mismatched_models(store, models):
    model = CascadeModel.load(models)
    with pytest.raises(ValueError, match="other inputs"):
        replace(
            model, preparation=replace(model.preparation, encoder=OneHotEncoder(()))
        )
    model.preparation.save(store)
    model.classifier.save(store)
    with pytest.raises(MissingArtifactError, match="isolation_forest"):
        CascadeModel.load(store)
