"""Test running totals, sketches and quantiles against NumPy, lowering limits to exercise the large-data paths."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowguard.functions.vectors import to_vectors
from flowguard.operators import quantiles, ranking, sketches

FRACTIONS = [0.0, 0.05, 0.5, 0.5001, 0.95, 1.0]
COLUMNS = ["long_tail", "mostly_zero", "narrow", "gappy", "single"]


@pytest.fixture(scope="module")
def table():
    rng, num_rows = np.random.default_rng(1), 40_000
    return pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "group": rng.choice(
                np.array(["hot", "rare", None]), num_rows, p=[0.9, 0.001, 0.099]
            ),
            "long_tail": rng.standard_cauchy(num_rows) ** 3,
            "mostly_zero": rng.exponential(size=num_rows)
            * (rng.random(num_rows) < 0.05),
            "narrow": 1e9 + np.arange(num_rows) * 1e-3,
            "gappy": np.where(
                rng.random(num_rows) < 0.7, np.nan, rng.integers(0, 50, num_rows)
            ),
            "single": np.r_[7.0, np.full(num_rows - 1, np.nan)],
        }
    )


@pytest.fixture(scope="module")
def frame(spark, table):
    return (
        spark.createDataFrame(table)
        .repartitionByRange(5, "id")
        .withColumn("empty", F.lit(None))
        .cache()
    )


@pytest.fixture(params=["default limits", "tight limits"])
def limits(request, monkeypatch):
    if request.param == "tight limits":
        monkeypatch.setattr(ranking, "WINDOW_ROWS", 10)
        monkeypatch.setattr(sketches, "MERGE_FAN_IN", 2)


def test_running_totals_match_cumulative_sum(frame, table, limits):
    totals_df = ranking.with_running_totals(
        frame, ["group"], [F.desc("id")], {"total": F.col("id")}, len(table)
    )
    expected = table[::-1].groupby("group", dropna=False)["id"].cumsum().sort_index()
    assert totals_df.toPandas().sort_values("id")["total"].tolist() == expected.tolist()


def test_exact_column_quantiles_match_pandas(frame, table, limits):
    actual = quantiles.column_quantiles(frame, [*COLUMNS, "empty"], FRACTIONS)
    assert actual["empty"] == (0, None)
    for col_name in COLUMNS:
        assert actual[col_name].value_count == table[col_name].count()
        np.testing.assert_allclose(
            actual[col_name].values, table[col_name].quantile(FRACTIONS), rtol=1e-13
        )


def test_exact_grouped_quantiles_match_pandas(frame, table, limits):
    actual = quantiles.grouped_quantiles(
        frame, ["long_tail", "gappy"], FRACTIONS, ["group"]
    ).collect()
    assert len(actual) == 6
    for row in actual:
        values = table.loc[table["group"].isin([row.group]), row.feature]
        np.testing.assert_allclose(
            row.quantiles, values.quantile(FRACTIONS), rtol=1e-13
        )


def test_approximate_quantiles_are_within_rank_error(frame, table, limits):
    actual = quantiles.approximate_quantiles(
        frame, COLUMNS, FRACTIONS, ["group"]
    ).collect()
    assert len(actual) == 3 * len(COLUMNS)
    for row in actual:
        values = np.sort(
            table.loc[table["group"].isin([row.group]), row.feature].dropna()
        )
        assert row.value_count == len(values)
        assert (row.quantiles is None) == (len(values) == 0)
        for fraction, value in zip(FRACTIONS, row.quantiles or ()):
            rank = max(math.ceil(fraction * len(values)) - 1, 0)
            assert (
                value
                in values[rank : rank + int(quantiles.RANK_ERROR * len(values)) + 1]
            )


@pytest.mark.parametrize("exact", [True, False])
def test_empty_input_returns_no_quantiles(frame, exact):
    assert quantiles.column_quantiles(frame.limit(0), ["narrow"], [0.5], exact) == {
        "narrow": (0, None)
    }


def test_sketch_task_peak_memory_is_about_one_chunk():
    rng = np.random.default_rng(6)
    columns = [f"column_{i}" for i in range(80)]
    batches = (
        pa.record_batch({"values": to_vectors(rng.random((5_000, 80)))})
        for _ in range(45)
    )
    tracemalloc.start()
    try:
        value_count = sum(
            sum(batch["value_count"].to_pylist())
            for batch in sketches._build_sketches(batches, [], columns, 2_000)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert value_count == 45 * 5_000 * 80
    assert peak_bytes < 1.3 * 8 * sketches.CHUNK_VALUES
