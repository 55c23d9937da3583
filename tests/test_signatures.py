"""Tests for the signature rules and the signature detection job."""

from dataclasses import replace

import pytest

from flowguard.detectors import signatures
from flowguard.operators.preparation import LabelEncoder
from flowguard.plans import training
from flowguard.runtime import local_frame
from flowguard.schema import STANDARD_CLASSES
from tests.support import column, make_flat_df, rows

NAN, INFINITY = float("nan"), float("inf")
CASES = [
    (
        {"flow_duration": 100.0, "total_fwd_packets": 2.0, "flow_packets_s": 9e9},
        "PortScan",
    ),
    ({"flow_packets_s": 5000.0, "destination_port": 80}, "DoS Hulk"),
    ({"flow_packets_s": None, "flow_bytes_s": INFINITY}, "DoS Hulk"),
    ({"destination_port": 21, "flow_duration": 6e6}, "FTP-Patator"),
    ({"destination_port": 22, "flow_duration": 1e6}, "SSH-Patator"),
    ({"destination_port": 443, "flow_bytes_s": 1e5}, "Heartbleed"),
    ({"flow_duration": 5e6, "total_fwd_packets": 50.0}, "Bot"),
    ({"destination_port": 443, "flow_bytes_s": NAN}, "Web Attack - Brute Force"),
    ({"flow_duration": NAN, "flow_packets_s": NAN, "destination_port": None}, "BENIGN"),
    ({"destination_port": 8080}, "BENIGN"),
]


def test_first_matching_rule_takes_precedence(spark):
    predictions_df = signatures.apply_rules(
        make_flat_df(spark, *(overrides for overrides, _ in CASES))
    )
    assert column(predictions_df, "predicted_label", "flow_id") == [
        label for _, label in CASES
    ]


def test_missing_columns_use_defaults_and_thresholds_are_configurable(spark):
    durations_df = local_frame(
        spark, [(50.0,), (500.0,), (2e6,)], "flow_duration double"
    )
    assert column(signatures.apply_rules(durations_df), "rule_no", "flow_duration") == [
        1,
        None,
        None,
    ]
    thresholds = signatures.Thresholds(scan_duration_max=500, ssh_port=-1)
    assert column(
        signatures.apply_rules(durations_df, thresholds), "rule_no", "flow_duration"
    ) == [1, 1, 4]


def test_tuning_falls_back_to_defaults_for_missing_data(spark):
    durations_df = local_frame(spark, [(0.0,), (1000.0,)], "flow_duration double")
    assert signatures.tune_thresholds(durations_df) == replace(
        signatures.DEFAULT_THRESHOLDS, scan_duration_max=50.0
    )
    assert (
        signatures.tune_thresholds(durations_df.limit(0))
        == signatures.DEFAULT_THRESHOLDS
    )


def test_rule_metrics_include_all_rules_for_empty_input(spark):
    assert rows(
        signatures.compute_rule_metrics(make_flat_df(spark)), "rule_no", "matched"
    ) == [(rule_no, 0) for rule_no in range(1, 8)]


def test_run_raises_if_saved_encoder_lacks_rule_label(spark, store):
    run_folders = training.RunFolders.within(store)
    LabelEncoder(
        tuple(label for label in STANDARD_CLASSES if label != "Heartbleed")
    ).save(run_folders.models)
    with pytest.raises(ValueError, match="lacks.*Heartbleed"):
        training.run_signatures(run_folders, make_flat_df(spark))
