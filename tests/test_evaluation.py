"""Tests for confusion matrices, reports, summaries and their CSV exports."""

from pathlib import Path

import pytest
from flowguard.operators import anomaly_review, ranking
from flowguard.runtime import local_frame
from tests.support import rows

CONFUSION_SCHEMA = "true_label string, predicted_label string, row_count bigint"


def test_contamination_sweep_does_not_split_ties_when_run_is_partitioned(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 2)
    records = [
        (1, "BENIGN", 0.1),
        (1, "BENIGN", 0.2),
        (1, "ATTACK", 0.2),
        (1, "BENIGN", 0.2),
        (1, "ATTACK", 0.3),
    ]
    scores_df = local_frame(
        spark,
        [*records, (2, "BENIGN", 0.5)],
        "run_id bigint, true_label string, anomaly_score double",
    )
    assert rows(anomaly_review.sweep_contamination(scores_df, [50])) == [
        (1, 50, 0.2, 1, 1, 1.0, 0.5),
        (2, 50, 0.5, 0, 0, 0.0, 0.0),
    ]
