"""Tests for oversampling and edited nearest neighbours (ENN), against brute force on the prepared training flows."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from flowguard.operators import balancing
from flowguard.plans import training
from flowguard.queries import balancing as queries
from flowguard.queries.preparation_sql import CLASSIFIER_FEATURE_MATRIX
from flowguard.runtime import local_frame
from tests.support import brute_force_neighbours, rows, run_sql


@pytest.fixture(scope="module")
def truth(small):
    """Return the SQL-prepared training points and the ten nearest neighbours of each minority-class point."""
    train_pdf = (
        run_sql(small, CLASSIFIER_FEATURE_MATRIX)
        .to_pandas()
        .query("dataset == 'train'")
        .sort_values("flow_id")
    )
    ids = train_pdf.flow_id.to_numpy()
    labels = train_pdf.label.to_numpy()
    vectors = np.column_stack(
        [
            np.stack(train_pdf.features),
            train_pdf.hour_of_day,
            np.stack(train_pdf.indicators),
        ]
    )
    class_sizes = train_pdf.label.value_counts()
    to_add = (min(2000, class_sizes.max() // 2) - class_sizes).loc[
        lambda shortfall: shortfall > 0
    ]
    minority = np.flatnonzero(train_pdf.label.isin(to_add.index))
    nearest, distances = brute_force_neighbours(ids, vectors, 10, minority)
    other_class_counts = (labels[nearest] != labels[minority, None]).sum(axis=1)
    return SimpleNamespace(
        ids=ids,
        labels=labels,
        vectors=vectors,
        to_add=to_add,
        minority=minority,
        nearest=nearest,
        distances=distances,
        strangers=other_class_counts,
        danger=minority[(other_class_counts >= 5) & (other_class_counts < 10)],
    )


def check_and_interpolate(truth, synthetic_pdf, k_neighbours):
    """Validate each synthetic row's seed, neighbour and step, and return the interpolated vectors."""
    seeds, neighbours = (
        np.searchsorted(truth.ids, synthetic_pdf[name])
        for name in ("seed_id", "neighbour_id")
    )
    assert (truth.labels[seeds] == synthetic_pdf.label).all()
    valid_pairs = set()
    for label in set(synthetic_pdf.label):
        class_idx = np.flatnonzero(truth.labels == label)
        nearest, _ = brute_force_neighbours(
            truth.ids[class_idx], truth.vectors[class_idx], k_neighbours
        )
        valid_pairs |= {
            (seed, idx)
            for seed, knn_idx in zip(class_idx, class_idx[nearest])
            for idx in knn_idx
        }
    assert set(zip(seeds, neighbours)) <= valid_pairs
    assert synthetic_pdf.step.between(0, 1, inclusive="left").all()
    assert synthetic_pdf.step.mean() == pytest.approx(0.5, abs=0.02)
    start = truth.vectors[seeds]
    end = truth.vectors[neighbours]
    return start + synthetic_pdf.step.to_numpy()[:, None] * (end - start)


def make_collinear_points_df(spark, **coords_by_label):
    points = [
        (label, [float(coord)])
        for label, coords in coords_by_label.items()
        for coord in coords
    ]
    return local_frame(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "flow_id bigint, label string, inputs array<double>",
    )


def test_targets_respect_floor_and_largest_class_share(spark):
    flows_df = make_collinear_points_df(
        spark, a=range(9_000), b=range(2_000), c=range(5)
    )
    assert balancing.choose_targets(flows_df) == {"c": (5, 2_000)}
    assert balancing.choose_targets(flows_df, floor=None, largest_share=1) == {
        "b": (2_000, 9_000),
        "c": (5, 9_000),
    }
    assert balancing.choose_targets(
        make_collinear_points_df(spark, a=range(181), b=range(90), c=range(5))
    ) == {"c": (5, 90)}
    assert balancing.choose_targets(flows_df.limit(0)) == {}


def test_minority_neighbours_match_brute_force(spark, small, truth):
    result_pdf = (
        queries.minority_neighbours(spark, small)
        .toPandas()
        .sort_values(["flow_id", "neighbour_rank"])
    )
    assert result_pdf.neighbour_id.tolist() == truth.ids[truth.nearest].ravel().tolist()
    np.testing.assert_allclose(result_pdf.distance, truth.distances.ravel(), rtol=1e-9)
    assert (~result_pdf.same_class).sum() == truth.strangers.sum()


def test_danger_flows_have_five_to_nine_other_class_neighbours(spark, small, truth):
    result_pdf = (
        queries.borderline_danger_flows(spark, small).toPandas().sort_values("flow_id")
    )
    assert result_pdf.other_class_neighbours.tolist() == truth.strangers.tolist()
    assert result_pdf.status.tolist() == [
        ("safe", "danger", "noise")[count // 5] for count in truth.strangers
    ]


def test_borderline_smote_interpolates_between_danger_flow_and_same_class_neighbour(
    spark, small, truth
):
    synthetic_pdf = queries.borderline_oversample(spark, small).toArrow().to_pandas()
    numbers_by_label = (
        synthetic_pdf.groupby("label").synthetic_no.apply(sorted).to_dict()
    )
    assert numbers_by_label == {
        label: list(range(1, truth.to_add[label] + 1))
        for label in truth.labels[truth.danger]
    }
    assert set(synthetic_pdf.seed_id) == set(truth.ids[truth.danger])
    np.testing.assert_allclose(
        np.stack(synthetic_pdf.features),
        check_and_interpolate(truth, synthetic_pdf, 3),
        rtol=1e-9,
        atol=1e-9,
    )


def test_only_classes_without_danger_flows_have_shortfall(spark, small, truth):
    seed_counts = pd.Series(truth.labels[truth.danger]).value_counts()
    expected = [
        (label, seed_counts.get(label, 0), 0 if label in seed_counts else to_add)
        for label, to_add in truth.to_add.items()
    ]
    assert rows(
        queries.oversampling_shortfall(spark, small),
        "label",
        "danger_flows",
        "shortfall",
    ) == sorted(expected)


def test_enn_uses_three_nearest_neighbours(spark, small, truth):
    nearest, distances = brute_force_neighbours(truth.ids, truth.vectors, 3)
    neighbours_pdf = (
        queries.approx_flow_neighbours(spark, small)
        .toPandas()
        .sort_values(["flow_id", "neighbour_rank"])
    )
    assert np.isclose(neighbours_pdf.distance, distances.ravel()).mean() > 0.98
    is_kept = (
        queries.edited_neighbour_cleaning(spark, small)
        .toPandas()
        .sort_values("flow_id")
        .kept
    )
    assert (
        is_kept == (truth.labels[nearest] == truth.labels[:, None]).all(axis=1)
    ).mean() > 0.99


def test_smote_enn_applies_same_rule_to_real_and_synthetic_points(spark, small, truth):
    marked_pdf = (
        queries.oversample_and_clean(spark, small).toPandas().sort_values("flow_id")
    )
    synthetic_pdf = marked_pdf[marked_pdf.flow_id.isna()]
    assert synthetic_pdf.label.value_counts().to_dict() == truth.to_add.to_dict()
    vectors = np.vstack([truth.vectors, check_and_interpolate(truth, synthetic_pdf, 5)])
    labels = marked_pdf.label.to_numpy()

    dropped_idx = np.flatnonzero(~marked_pdf.kept)[::2]
    kept_idx = np.flatnonzero(marked_pdf.kept)[::30]
    for sample_idx, expected_kept in ((dropped_idx, False), (kept_idx, True)):
        nearest, _ = brute_force_neighbours(
            np.arange(len(vectors)), vectors, 3, sample_idx
        )
        assert (
            (labels[nearest] == labels[sample_idx, None]).all(axis=1) == expected_kept
        ).mean() > 0.98


def test_oversampling_reports_safe_and_singleton_classes_and_is_deterministic(
    spark, job_log
):
    points_df = make_collinear_points_df(
        spark,
        large=range(40),
        border=[10.1, 10.2, 10.3],
        safe=range(1000, 1012),
        single=[20.5],
    )
    oversampling = training.oversample_borderline(points_df)
    assert oversampling.sizes_after() == {"border": 20, "safe": 12, "single": 1}
    assert "'safe' has 12 of the 20" in job_log.text
    assert rows(
        oversampling.balanced().where("synthetic_no = 0"), *points_df.columns
    ) == rows(points_df)
    assert rows(
        training.oversample_borderline(points_df.repartition(3)).synthetic
    ) == rows(oversampling.synthetic)


def test_balanced_classes_are_not_oversampled(spark):
    points_df = make_collinear_points_df(spark, left=range(5), right=range(5))
    assert training.oversample_borderline(points_df).balanced().count() == 10


def test_majority_vote_enn_tolerates_one_other_class_neighbour(spark):
    points_df = make_collinear_points_df(spark, large=[0, 1, 2, 3], stray=[1.5])
    assert balancing.mark_enn_kept(points_df).where("kept").isEmpty()
    assert rows(
        balancing.mark_enn_kept(points_df, unanimous=False).where("NOT kept"), "label"
    ) == [("stray",)]


def test_enn_marking_does_not_reshuffle_points(spark, capsys):
    label_expr = "if(id < 150, 'low', 'high') AS label"
    points_df = spark.range(300).selectExpr(
        "id AS flow_id", label_expr, "array(double(id)) AS inputs"
    )
    marked_df = balancing.mark_enn_kept(points_df)
    marked_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(row.flow_id for row in marked_df.where("NOT kept").collect()) == [
        149,
        150,
        151,
    ]
