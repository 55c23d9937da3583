"""Tests for train/test splitting, scaling, imputation and encoding."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowguard.operators.preparation import (
    LabelEncoder,
    MedianImputer,
    FeaturePreprocessor,
    RobustScaler,
)
from flowguard.queries import preparation, profiles, signatures
from flowguard.queries.common import read_train_flows
from flowguard.runtime import local_frame
from flowguard.schema import FEATURES
from flowguard.sources.artifacts import MissingArtifactError
from tests.support import column, make_flat_df, rows

CLASS_SIZES = {"hot": 20_003, "few": 13, "three": 3, "two": 2, "one": 1, None: 10}


@pytest.fixture(scope="module")
def classes(spark):
    labels = [label for label, size in CLASS_SIZES.items() for _ in range(size)]
    return local_frame(spark, enumerate(labels), "flow_id bigint, kind string")


@pytest.fixture(scope="module")
def train(spark):
    null_features = {"idle_max": None}
    return make_flat_df(
        spark,
        {
            **null_features,
            "idle_min": 0.0,
            "protocol": "",
            "flow_timestamp": datetime(2024, 3, 4, 8),
        },
        {
            **null_features,
            "idle_min": 10.0,
            "protocol": "17",
            "flow_timestamp": datetime(2024, 3, 4, 11),
        },
        {**null_features, "idle_min": 20.0, "protocol": None, "flow_timestamp": None},
        {**null_features, "idle_min": None, "protocol": "6", "flow_timestamp": None},
    )


@pytest.fixture(scope="module")
def fitted(train):
    return FeaturePreprocessor.fit(train)


@pytest.fixture(scope="module")
def medium_flows(spark, medium):
    return read_train_flows(spark, medium).toArrow().to_pandas()


def assert_near_rank(estimate, values, quantile, rank_error):
    values = np.sort(values.dropna())
    low = math.floor((quantile - rank_error) * len(values))
    high = math.ceil((quantile + rank_error) * len(values))
    assert values[max(low - 1, 0)] <= estimate <= values[min(high, len(values) - 1)]


def test_scaler_handles_constant_and_all_null_features(fitted):
    scales = {scale.feature: scale[1:] for scale in fitted.scaler.scales}
    assert scales["idle_min"] == (3, 5.0, 10.0, 15.0, 10.0)
    assert scales["idle_std"] == (4, 1.0, 1.0, 1.0, 1.0)
    assert scales["idle_max"] == (0, None, None, None, 1.0)


def test_null_training_inputs_are_imputed_with_medians(train, fitted):
    assert fitted.input_names[-5:] == [
        "hour_of_day",
        "protocol_",
        "protocol_17",
        "protocol_6",
        "port_group_Other",
    ]
    trailing_inputs = [
        inputs[-7:] for inputs in column(fitted.points(train), "inputs", "flow_id")
    ]
    assert trailing_inputs == [
        [0, -1, 8, 1, 0, 0, 1],
        [0, 0, 11, 0, 1, 0, 1],
        [0, 1, 9.5, 0, 0, 0, 1],
        [0, 0, 9.5, 0, 0, 1, 1],
    ]


def test_incomplete_uploads_are_aligned_to_training_features(spark, fitted):
    upload_df = local_frame(
        spark,
        [(float("nan"), float("inf"), 5.0, "132")],
        "idle_mean double, idle_std double, idle_max double, protocol string",
    )
    inputs = dict(
        zip(
            fitted.input_names,
            upload_df.select(fitted.inputs(upload_df, upload=True)).first()[0],
            strict=True,
        )
    )
    assert inputs["idle_min"] == -1
    assert inputs["source_port"] == -50_000
    assert not any(
        inputs[name]
        for name in (
            "idle_mean",
            "idle_std",
            "idle_max",
            *fitted.input_names[len(FEATURES) :],
        )
    )


def test_preprocessor_save_load_round_trip(store, fitted):
    with pytest.raises(MissingArtifactError, match="scaler"):
        RobustScaler.load(store)
    fitted.save(store)
    assert FeaturePreprocessor.load(store) == fitted


def test_imputer_uses_training_medians_for_both_splits(spark, train):
    test_df = make_flat_df(
        spark,
        {"source_port": None, "idle_min": 1e9},
        {"idle_min": None, "idle_max": None},
    )
    imputer = MedianImputer.fit(train, test_df, FEATURES)
    assert imputer.medians == {"source_port": 50_000, "idle_max": None, "idle_min": 10}
    assert rows(imputer.fill(test_df), "source_port", "idle_min", "idle_max") == [
        (50_000, 10, None),
        (50_000, 1e9, 1),
    ]
    complete_df = make_flat_df(spark, {})
    assert (
        MedianImputer.fit(complete_df, complete_df, FEATURES)
        .filled_cells(complete_df, ["flow_id"])
        .isEmpty()
    )


def test_labels_are_encoded_in_code_point_order(spark):
    flows_df = local_frame(
        spark,
        [("DoS slowloris",), ("DoS Slowhttptest",), ("it's \\ ${odd}",)],
        "label string",
    )
    encoder = LabelEncoder.fit(flows_df)
    assert encoder.labels == ("DoS Slowhttptest", "DoS slowloris", "it's \\ ${odd}")
    encoded = [encoder.encode(F.lit(label)) for label in (*encoder.labels, "unseen")]
    assert rows(spark.range(1), *encoded, *map(encoder.decode, encoded)) == [
        (0, 1, 2, None, *encoder.labels, None)
    ]


def test_approximate_scaler_quartiles_are_within_rank_error(
    spark, medium, medium_flows
):
    scales = preparation.approx_robust_scaler(spark, medium).collect()
    assert [row.feature for row in scales] == list(FEATURES)
    for row in scales:
        assert row.value_count == medium_flows[row.feature].count()
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_rank(estimate, medium_flows[row.feature], quantile, 0.001)


def test_per_session_thresholds_are_within_rank_error(spark, medium, medium_flows):
    sessions = signatures.approx_signature_thresholds(spark, medium).collect()
    assert sum(row.flows for row in sessions) == len(medium_flows)
    for row in sessions:
        session_pdf = medium_flows[medium_flows.source_day.isin([row.source_day])]
        assert_near_rank(row.duration_max, session_pdf.flow_duration, 0.05, 0.001)
        assert_near_rank(row.packets_s_min, session_pdf.flow_packets_s, 0.95, 0.001)


def test_class_profile_describes_every_feature(spark, medium, medium_flows):
    profile = profiles.class_feature_profile(spark, medium).collect()
    groups = dict(list(medium_flows.groupby("label")))
    assert len(profile) == len(groups) * len(FEATURES)
    for row in profile:
        values = groups[row.label][row.feature]
        expected_stats = (
            values.count(),
            values.isna().sum(),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        )
        assert row[2:8] == pytest.approx(expected_stats, rel=1e-9)
        for estimate, quantile in zip(
            row[8:], (0.05, 0.25, 0.5, 0.75, 0.95), strict=True
        ):
            assert_near_rank(estimate, values, quantile, 0.01)
