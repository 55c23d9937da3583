"""Ad-hoc queries for analysts. Results stay distributed and benefit from predicate pushdown and column pruning."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession


def fetch_query(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    **tables: DataFrame
) -> DataFrame:
    """Run a parameterized SQL query, resolving ``:name`` from ``parameters`` and ``{name}`` from ``tables``.

    Parameters are bound as values, so they are safe from SQL injection.
    """
    return spark.sql(query, args=dict(parameters or {}), **tables)


def fetch_table(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: Column | str | None = None,
    limit: int | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply an optional filter, sort, limit and projection. A unique ``order_by`` makes the limit deterministic."""
    if where is not None:
        df = df.filter(where)
    if order_by:
        df = df.orderBy(*order_by)
    if limit is not None:
        df = df.limit(limit)
    return df.select(*columns) if columns else df


def fetch_flows_of_class(facts: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Return the flow facts that exactly match ``label``. Only the matching dimension row is broadcast."""
    query = """
        SELECT /*+ BROADCAST(labels) */ labels.label, facts.*
        FROM {facts} AS facts JOIN {labels} AS labels ON facts.label_id = labels.label_id
        WHERE labels.label = :label
    """
    return fetch_query(
        facts.sparkSession, query, {"label": label}, facts=facts, labels=labels
    )
