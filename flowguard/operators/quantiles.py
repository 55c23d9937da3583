"""Exact and approximate quantiles of many columns at once.

An exact quantile is interpolated linearly at position ``p * (n - 1)`` of the n sorted values.
Spark's built-in ``percentile`` would collect all values in a single task. Nulls and NaN are skipped.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.arrays import double_array, string_array
from flowguard.operators.ranking import with_running_totals
from flowguard.operators.sketches import values_at_ranks
from flowguard.runtime import (
    broadcast_if_small,
    checkpoint,
    join_null_safe,
    local_frame,
    run_with_metrics,
)

# Maximum rank error of an approximate quantile, as a fraction of the row count.
RANK_ERROR = 0.0005


class Quantiles(NamedTuple):
    """A column's value count and one quantile per probability. ``values`` is None if the count is 0."""

    value_count: int = 0
    values: Sequence[float] | None = None


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
) -> dict[str, Quantiles]:
    """Compute each column's quantiles, in one pass if approximate and at most two if exact.

    A sketch brackets each exact quantile. The second pass only counts the values outside the
    brackets, so only the few inside them are shuffled and ranked.
    """

    def get_bracket_ranks(count: int) -> list[int]:
        positions = [p * (count - 1) for p in probabilities]
        margin = math.ceil(RANK_ERROR * count)
        return [
            rank
            for position in positions
            for rank in (math.floor(position) - margin, math.ceil(position))
        ]

    defaults = dict.fromkeys(columns, Quantiles())
    if not exact:
        return defaults | _collect_quantiles(
            approximate_quantiles(df, columns, probabilities)
        )

    brackets = _collect_quantiles(
        values_at_ranks(df, columns, get_bracket_ranks, RANK_ERROR)
    )
    # Equal lower and upper bounds give the exact quantile, so flags and counters rarely need the second pass.
    resolved = {
        name: Quantiles(n, bounds[::2])
        for name, (n, bounds) in brackets.items()
        if bounds[::2] == bounds[1::2]
    }
    unresolved = {
        name: bracket for name, bracket in brackets.items() if name not in resolved
    }
    return (
        defaults
        | resolved
        | (
            _exact_quantiles_from_brackets(df, unresolved, probabilities)
            if unresolved
            else {}
        )
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    relative_error: float = RANK_ERROR,
) -> DataFrame:
    """Return ``feature``, ``value_count`` and approximate ``quantiles`` (null if no values) per group and column."""
    return values_at_ranks(
        df,
        columns,
        lambda count: [math.ceil(p * count) - 1 for p in probabilities],
        relative_error,
        by,
    )


def grouped_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Compute exact quantiles for any number and size of groups, omitting group-column pairs with no values."""
    group_keys = [*by, "position"]
    values = _unpivot_values(df, columns, by)
    group_sizes = values.groupBy(*group_keys).agg(F.count("*").alias("value_count"))
    group_sizes, metrics = run_with_metrics(
        group_sizes, checkpoint, largest=F.max("value_count")
    )
    values = join_null_safe(
        values, broadcast_if_small(group_sizes, metrics["rows"]), group_keys
    )
    return _rank_and_interpolate(
        values, columns, probabilities, metrics["largest"] or 0, by
    )


def _exact_quantiles_from_brackets(
    df: DataFrame, brackets: dict[str, Quantiles], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles from per-column ``brackets`` of alternating lower and upper bounds, one pair per probability."""
    rows = [
        (i, count, sorted(bounds[::2]), sorted(bounds[1::2]))
        for i, (count, bounds) in enumerate(brackets.values())
    ]
    schema = "position int, value_count bigint, lows array<double>, highs array<double>"
    values = _unpivot_values(df, list(brackets)).join(
        F.broadcast(local_frame(df.sparkSession, rows, schema)), "position"
    )

    # Clamping outside values to a bracket bound preserves their order, and therefore the ranks inside the brackets.
    cases = " ".join(
        f"WHEN value <= highs[{i}] THEN greatest(value, lows[{i}])"
        for i in range(len(probabilities))
    )
    clamped = values.withColumn(
        "value", F.expr(f"CASE {cases} ELSE highs[{len(probabilities) - 1}] END")
    )
    max_distinct = len(probabilities) * (
        4 + int(2 * RANK_ERROR * max(count for count, _ in brackets.values()))
    )
    return _collect_quantiles(
        _rank_and_interpolate(clamped, list(brackets), probabilities, max_distinct)
    )


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    unpivoted = df.select(
        *by, F.posexplode(double_array(columns)).alias("position", "value")
    )
    return unpivoted.filter("value IS NOT NULL AND NOT isnan(value)")


def _rank_and_interpolate(
    values: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    max_distinct: int,
    by: Sequence[str] = (),
) -> DataFrame:
    group_keys = [*by, "position", "value_count"]
    counts = values.groupBy(*group_keys, "value").count()
    ranked = with_running_totals(
        counts, group_keys, ["value"], {"up_to": F.col("count")}, max_distinct
    )
    quantiles = ranked.groupBy(*group_keys).agg(
        F.array(*map(_interpolate_quantile, probabilities)).alias("quantiles")
    )
    return quantiles.select(
        *by,
        string_array(columns)[F.col("position")].alias("feature"),
        "value_count",
        "quantiles",
    )


def _interpolate_quantile(probability: float) -> Column:
    position = f"({probability!r}D * (value_count - 1))"
    lower, upper = (
        f"min(value) FILTER (WHERE up_to > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({position} - floor({position})) * ({upper} - {lower})")


def _collect_quantiles(quantiles: DataFrame) -> dict[str, Quantiles]:
    return {
        row.feature: Quantiles(row.value_count, row.quantiles)
        for row in quantiles.collect()
        if row.value_count
    }
