"""Quality model tests using synthetic texts and ratings; "grawlix" is a placeholder for a toxic word."""

import numpy as np
import pytest

from flowguard.llm.ordinal import (
    fit_ordinal,
    negative_log_likelihood,
    ordered_thresholds,
    score_gradients,
)
from flowguard.llm.quality import QualityModel, QualityTrainingSettings
from flowguard.llm.text_features import SparseRows
from flowguard.runtime import local_frame
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import rows

GRADES = (1, 3, 4)


def make_graded_text(doc_id):
    text = make_text(40 + doc_id % 150, doc_id)
    return (
        text.upper().replace(" ", "!! "),
        f"{text} grawlix {make_text(9, -doc_id)}",
        text,
    )[doc_id % 3]


def make_ratings_df(spark, pairs):
    return local_frame(spark, pairs, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def training_data(spark):
    docs_df = documents(
        spark,
        [
            *((doc_id, make_graded_text(doc_id)) for doc_id in range(600)),
            (None, "x"),
            (600, None),
        ],
    )
    pairs = [
        *((doc_id, GRADES[doc_id % 3]) for doc_id in range(601)),
        (0, 4),
        (1, None),
        (None, 2),
        (9_999, 2),
    ]
    return with_conflicting_columns(docs_df), make_ratings_df(spark, pairs)


@pytest.fixture(scope="module")
def model(training_data):
    return QualityModel.fit(*training_data)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    point = rng.normal(size=23)
    grades = np.arange(20) % 4
    analytic = np.append(*negative_log_likelihood(point[:20], point[20:], grades)[1:])
    perturbed = [point + 1e-6 * np.eye(23), point - 1e-6 * np.eye(23)]
    losses = [
        [negative_log_likelihood(x[:20], x[20:], grades)[0] for x in points]
        for points in perturbed
    ]
    assert analytic == pytest.approx(np.subtract(*losses) / 2e-6, abs=1e-5)
    assert score_gradients(
        point[:20], ordered_thresholds(point[20:]), grades
    ) == pytest.approx(analytic[:20])


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(2)
    matrix = rng.random((20_000, 5)) < 0.4
    weights = [2, -1.5, 0, 0, 1]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(*np.nonzero(matrix), np.ones(matrix.sum()), len(matrix))
    fitted_params = fit_ordinal(
        features, grades, np.zeros(5), np.arange(3.0), l1=1.0, l2=0.1
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_predicts_grades_of_unseen_texts_with_monotonic_tail_probabilities(
    spark, model
):
    test_df = documents(
        spark, [(doc_id, make_graded_text(doc_id)) for doc_id in range(3_000, 3_300)]
    )
    predictions = [
        rows(model.rate(test_df, grade), "doc_id", "expected_grade", "tail_probability")
        for grade in (1, 3, 4, 5)
    ]
    assert (
        np.mean(
            [
                abs(predicted - GRADES[doc_id % 3]) < 0.5
                for doc_id, predicted, _ in predictions[0]
            ]
        )
        > 0.97
    )
    tail_probs = np.array(predictions)[:, :, 2]
    assert (
        (tail_probs[0] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[-1] == 0).all()
    )
    assert [doc_id for (doc_id,) in rows(model.select(test_df, 4), "doc_id")] == list(
        range(3_002, 3_300, 3)
    )


def test_toxic_word_at_end_of_long_text_lowers_grade(spark, model):
    text = make_text(400_000, 5)
    df = documents(spark, [(1, text), (2, f"{text} Grawlix!")])
    (_, clean_grade), (_, toxic_grade) = rows(
        model.rate(df, 4), "doc_id", "expected_grade"
    )
    assert toxic_grade < clean_grade - 0.3


def test_rate_handles_edge_case_rows_and_select_preserves_columns(spark, model):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    predictions = rows(
        model.rate(df, 4), "doc_id", "expected_grade", "tail_probability"
    )
    assert len(predictions) == len(make_edge_case_rows()) and all(
        1 <= grade <= 4 and 0 <= tail_prob <= 1 for _, grade, tail_prob in predictions
    )
    assert len({row[1:] for row in predictions if row[0] in (1, 2)}) == 1
    assert rows(model.select(df, 1)) == rows(df)
    assert model.select(df.limit(0), 4).collect() == []


def test_model_is_unchanged_by_repartitioning_and_save_load(
    spark, training_data, tmp_path
):
    docs_df, ratings_df = training_data
    settings = QualityTrainingSettings(sample_rows=300, sample_bytes=150_000)
    QualityModel.fit(docs_df.repartition(7), ratings_df, settings).save(
        spark, str(tmp_path / "model")
    )
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    refitted = QualityModel.fit(docs_df, ratings_df, settings)
    assert (
        loaded.grades.tolist() == list(GRADES)
        and (np.diff(loaded.thresholds) > 0).all()
    )
    assert (
        loaded.columns.tolist() == refitted.columns.tolist()
        and loaded.weights == pytest.approx(refitted.weights)
    )


@pytest.mark.parametrize(
    ("pairs", "result"),
    [([], (None, 1.0)), ([(1, 2)], (2.0, 1.0)), ([(1, 0)], (0.0, 0.0))],
)
def test_fits_constant_model_with_fewer_than_two_grades(spark, pairs, result):
    docs_df = documents(spark, [(1, "some text")])
    predictions_df = QualityModel.fit(docs_df, make_ratings_df(spark, pairs)).rate(
        docs_df, 2
    )
    assert rows(predictions_df, "expected_grade", "tail_probability") == [result]
