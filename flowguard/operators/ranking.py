"""Running totals and row numbers within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.runtime import checkpoint, join_null_safe, materialize_lookup

# Maximum number of rows per group to sort in a single task.
WINDOW_ROWS = 200_000


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    max_group_size: int,
) -> DataFrame:
    """Add a per-group running total for each entry in ``sum_exprs``, including the current row.

    ``max_group_size`` is an upper bound on the rows per group. A window would send a whole group
    to one task, so larger groups are range-partitioned instead: each partition is summed
    independently and then offset by the totals of the preceding partitions.
    """

    def build_running_sums(*partition_by: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}

    if max_group_size <= WINDOW_ROWS:
        return df.withColumns(build_running_sums(*group))

    partitioned = checkpoint(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group, "_slice"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*partition_keys).agg(
        *(
            F.coalesce(F.sum(F.sum(expr)).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name, expr in sum_exprs.items()
        )
    )
    totals = {
        name: local_sum + F.col(f"_before_{name}")
        for name, local_sum in build_running_sums(*partition_keys).items()
    }
    return (
        join_null_safe(partitioned, materialize_lookup(offsets), partition_keys)
        .withColumns(totals)
        .select(*df.columns, *sum_exprs)
    )


def with_row_numbers(
    df: DataFrame,
    output_column: str,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    max_group_size: int,
) -> DataFrame:
    """Number each group's rows consecutively from 1; see :func:`with_running_totals`."""
    return with_running_totals(
        df, group, order_by, {output_column: F.lit(1)}, max_group_size
    )


def top_n_per_group(
    df: DataFrame,
    rank_column: str,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so this is safe for heavily skewed groups.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= count)
