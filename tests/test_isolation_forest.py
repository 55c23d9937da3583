"""Tests for the isolation forest anomaly detector."""

import numpy as np
import pytest

from flowguard.detectors import isolation_forest
from flowguard.detectors.isolation_forest import (
    IsolationForest,
    build_isolation_tree,
    average_path_length,
)
from flowguard.operators.preparation import RobustScaler
from flowguard.queries import anomalies
from flowguard.queries.preparation_sql import CLASSIFIER_FEATURE_MATRIX
from tests.support import make_flat_df, roc_auc, rows, run_sql


@pytest.fixture(scope="module")
def scored(spark, small):
    return (
        anomalies.anomaly_scores(spark, small)
        .toPandas()
        .sort_values("flow_id", ignore_index=True)
    )


def reference_path_lengths(sample, points, rng, depth=0):
    """Compute the path lengths of ``points`` in one isolation tree using the recursive definition."""
    non_constant_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 8 or not len(non_constant_features):
        return np.full(len(points), depth + average_path_length(len(sample)))
    feature = rng.choice(non_constant_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    path_lengths = np.zeros(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], threshold)
        path_lengths[mask] = reference_path_lengths(
            sample[compare(sample[:, feature], threshold)], points[mask], rng, depth + 1
        )
    return path_lengths


def test_scores_match_reference_implementation(small, scored):
    features_pdf = (
        run_sql(small, CLASSIFIER_FEATURE_MATRIX).to_pandas().sort_values("flow_id")
    )
    train, test = (
        np.stack(features_pdf.features[features_pdf.dataset == split])
        for split in ("train", "test")
    )
    rng = np.random.default_rng(3)
    path_lengths = np.mean(
        [
            reference_path_lengths(rng.choice(train, 256, replace=False), test, rng)
            for _ in range(100)
        ],
        axis=0,
    )
    assert (
        np.abs(
            scored.anomaly_score
            - (2 ** (-path_lengths / average_path_length(256)) - 0.5)
        ).mean()
        < 0.02
    )


def test_held_out_attacks_score_higher(scored):
    assert roc_auc(scored.anomaly_score, scored.binary_label == "ATTACK") > 0.75
    assert ((scored.anomaly_score > 0) == (scored.predicted_label == "ATTACK")).all()


def test_contamination_sets_flagged_fraction(spark, small, scored):
    flows_pdf = (
        anomalies.anomaly_contamination_labels(spark, small)
        .toPandas()
        .sort_values("flow_id")
    )
    train_pdf = flows_pdf[flows_pdf.dataset == "train"]
    attack_rate = (train_pdf.binary_label != "BENIGN").mean()
    assert flows_pdf.contamination.unique() == pytest.approx([attack_rate])
    np.testing.assert_allclose(
        flows_pdf.anomaly_score,
        flows_pdf.raw_score - train_pdf.raw_score.quantile(1 - attack_rate),
        atol=1e-12,
    )
    assert (train_pdf.predicted_label == "ATTACK").mean() == pytest.approx(
        attack_rate, abs=0.005
    )
    assert (
        flows_pdf[flows_pdf.dataset == "test"].raw_score.tolist()
        == scored.anomaly_score.tolist()
    )


def test_per_class_aggregates_match_overall_totals(spark, small, scored):
    by_class_pdf = anomalies.anomaly_recall_by_class(spark, small).toPandas()
    assert (by_class_pdf.flows.sum(), by_class_pdf.flagged.sum()) == (
        len(scored),
        (scored.anomaly_score > 0).sum(),
    )
    assert (by_class_pdf.mean_score * by_class_pdf.flows).sum() == pytest.approx(
        scored.anomaly_score.sum()
    )


def test_detector_scores_only_test_split(spark, small):
    flows_pdf = anomalies.run_anomaly_detector(spark, small).toPandas()
    test_pdf = flows_pdf[flows_pdf.split == "test"]
    assert (
        flows_pdf.anomaly_score.count()
        == flows_pdf.predicted_label.count()
        == len(test_pdf)
    )
    assert roc_auc(test_pdf.anomaly_score, test_pdf.binary_label == "ATTACK") > 0.75


@pytest.mark.parametrize("size", [100, 2_000, 300_000])
def test_each_tree_gets_independent_full_size_sample(spark, size):
    samples_pdf = isolation_forest.sample_flows_per_tree(
        spark.range(size).toDF("flow_id"), size, 20, 256, 42
    ).toPandas()
    assert (
        samples_pdf.groupby("tree").flow_id.nunique().tolist() == [min(size, 256)] * 20
    )
    assert samples_pdf.flow_id.nunique() > min(size, 20 * 256) / 2


@pytest.mark.parametrize("copies", [1, 5])
def test_identical_flows_are_not_anomalous_after_model_reload(spark, store, copies):
    flows_df = make_flat_df(spark, *[{}] * copies)
    IsolationForest.fit(
        flows_df, RobustScaler.fit(flows_df, ["idle_min"]), trees=3
    ).save(store)
    assert (
        rows(flows_df, IsolationForest.load(store).score(flows_df)) == [(0.0,)] * copies
    )


def test_tree_splits_adjacent_floats_and_respects_max_depth():
    adjacent_floats = np.array([[1.0], [np.nextafter(1.0, 2)]])
    assert build_isolation_tree(adjacent_floats, np.random.default_rng(0)).walk(
        adjacent_floats.T.copy()
    ).tolist() == [1, 2]
    assert (
        build_isolation_tree(
            np.arange(256.0)[:, None], np.random.default_rng(0)
        ).depth()
        == 8
    )
