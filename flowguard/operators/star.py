"""Star schema for flows: one fact table and four dimensions with surrogate keys."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.functions.flows import binary_label
from flowguard.operators.cleaning import deduplicate
from flowguard.operators.ranking import with_row_numbers
from flowguard.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    join_null_safe,
    local_frame,
    run_with_metrics,
)
from flowguard.schema import CAPTURE_FIELDS, COLUMN_TYPES, FLOW_KEY


class Dimension(NamedTuple):
    """A dimension definition. ``columns`` is the natural key used to join flows; the first is the member name."""

    name: str
    id_column: str
    columns: tuple[str, ...]
    allows_blank: bool

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            [f"{self.id_column} bigint", *(f"{name} string" for name in self.columns)]
        )


LABEL = Dimension("label", "label_id", ("label", "binary_label"), allows_blank=False)
DAY = Dimension("day", "day_id", ("source_day",), allows_blank=True)
PORT_GROUP = Dimension(
    "port_group", "port_group_id", ("port_group",), allows_blank=True
)
PROTOCOL = Dimension("protocol", "protocol_id", ("protocol",), allows_blank=False)
DIMENSIONS = (LABEL, DAY, PORT_GROUP, PROTOCOL)

ID_COLUMNS = tuple(dimension.id_column for dimension in DIMENSIONS)
FACT_COLUMNS = (*ID_COLUMNS, *COLUMN_TYPES)
FACT_KEY = (*FLOW_KEY, "label_id")

Dimensions = Mapping[Dimension, DataFrame]


def fact_schema(id_column: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in _fact_types(id_column).items()
    )


def extract_members(flows: DataFrame) -> DataFrame:
    """Return ``dimension``, ``member``, ``binary_label`` and the ``flows`` count for all dimensions in one scan."""
    member_structs = [
        F.struct(
            *_member_columns(dimension),
            F.lit(dimension.allows_blank).alias("allows_blank"),
        )
        for dimension in DIMENSIONS
    ]
    exploded = flows.select(F.inline(F.array(*member_structs)))
    valid = exploded.filter(
        F.col("member").isNotNull() & (F.col("allows_blank") | (F.trim("member") != ""))
    )
    return valid.groupBy("dimension", "member", "binary_label").agg(
        F.count("*").alias("flows")
    )


def build_members(flows: DataFrame) -> DataFrame:
    """Build the initial members of each dimension, assigning ``member_id`` from 1 in name order."""
    is_complete = (F.col("dimension") != LABEL.name) | F.col("binary_label").isNotNull()
    members, metrics = run_with_metrics(
        extract_members(flows).filter(is_complete).drop("flows"), checkpoint
    )
    return with_row_numbers(
        members, "member_id", ["dimension"], ["member", "binary_label"], metrics["rows"]
    )


def upsert_members(dimensions: Dimensions, incoming_members: DataFrame) -> DataFrame:
    """Merge :func:`extract_members` output into the stored members, preserving existing ids and appending new ones."""
    existing = union_dimensions(dimensions).withColumnRenamed("member_id", "stored_id")
    counts = incoming_members.groupBy("dimension", "member").agg(
        F.sum("flows").alias("flows")
    )
    max_ids = {
        d.name: F.max(F.when(F.col("dimension") == d.name, F.col("stored_id")))
        for d in dimensions
    }
    members, metrics = run_with_metrics(
        existing.join(counts, ["dimension", "member"], "full"), checkpoint, **max_ids
    )

    is_new = F.col("stored_id").isNull()
    last_id = F.coalesce(
        *(F.when(F.col("dimension") == name, metrics[name] or 0) for name in max_ids)
    )
    new_binary_label = F.when(
        F.col("dimension") == LABEL.name, binary_label(F.col("member"))
    )
    new_first_order = [F.col("stored_id").asc_nulls_first(), "member"]
    return with_row_numbers(
        members, "number", ["dimension"], new_first_order, metrics["rows"]
    ).select(
        "dimension",
        "member",
        F.when(is_new, new_binary_label)
        .otherwise(F.col("binary_label"))
        .alias("binary_label"),
        "stored_id",
        F.coalesce("stored_id", last_id + F.col("number")).alias("member_id"),
        F.coalesce("flows", F.lit(0)).alias("flows"),
    )


def union_dimensions(dimensions: Dimensions) -> DataFrame:
    """Union the dimension tables into a single DataFrame of members."""
    dfs = [
        table.select(*_member_columns(d), F.col(d.id_column).alias("member_id"))
        for d, table in dimensions.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def dimension_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Extract one dimension table from the combined members DataFrame."""
    key_columns = [
        F.col(source).alias(name)
        for source, name in zip(("member", "binary_label"), dimension.columns)
    ]
    dimension_members = members.filter(F.col("dimension") == dimension.name)
    return dimension_members.select(
        F.col("member_id").alias(dimension.id_column), *key_columns
    )


def look_up_dimension_ids(flows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add each dimension's surrogate key to every flow, or null if no member matches."""
    for dimension, table in _prepare_lookups(dimensions).items():
        flows = flows.join(table, list(dimension.columns), "left")
    return flows


def has_all_ids() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ID_COLUMNS))


def to_facts(flows_with_ids: DataFrame, id_column: str) -> DataFrame:
    """Keep the flows that matched every dimension and cast them to the fact table schema."""
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in _fact_types(id_column).items()
    ]
    return flows_with_ids.filter(has_all_ids()).selectExpr(*cast_exprs)


def find_new_facts(batch: DataFrame, existing: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``batch``, keeping each flow's first occurrence, and exclude flows already in ``existing``."""
    deduplicated = deduplicate(batch, FACT_KEY, id_column).drop("copies")
    return join_null_safe(
        deduplicated, existing.select(*FACT_KEY).distinct(), FACT_KEY, "left_anti"
    )


def with_member_names(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join facts to the dimensions to add member names, dropping facts with an unmatched key."""
    for dimension, table in _prepare_lookups(dimensions).items():
        facts = facts.join(table, dimension.id_column)
    return facts


def flatten(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize facts, replacing ids with names. The ids are dropped because ``label_id`` leaks the target."""
    return with_member_names(facts, dimensions).selectExpr(
        *CAPTURE_FIELDS, "binary_label", "port_group", "source_day"
    )


def validate_foreign_keys(
    facts: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate foreign keys in one scan. ``parent_keys`` maps each key to a single-column DataFrame of valid ids.

    Returns one row per key: ``fact_rows``, ``null_rows``, ``orphan_rows``, ``orphan_ids`` and ``holds`` (no orphans).
    """
    is_orphan = F.col("is_orphan")
    totals = (
        _count_key_references(facts, parent_keys)
        .groupBy("key_column")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.sum(F.when(F.col("id").isNull(), F.col("count")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_rows"),
            F.sort_array(F.collect_list(F.when(is_orphan, F.col("id")))).alias(
                "orphan_ids"
            ),
        )
    )
    return totals.withColumn("holds", F.col("orphan_rows") == 0)


def orphan_ids(facts: DataFrame, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return all orphan keys (see :func:`validate_foreign_keys`) as rows of ``key_column``, ``id`` and ``count``."""
    return (
        _count_key_references(facts, parent_keys).filter("is_orphan").drop("is_orphan")
    )


def _count_key_references(
    facts: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    key_structs = ", ".join(
        f"struct('{name}' AS key_column, bigint({name}) AS id)" for name in parent_keys
    )
    counts = (
        facts.selectExpr(f"inline(array({key_structs}))")
        .groupBy("key_column", "id")
        .count()
    )
    zero_counts = local_frame(
        facts.sparkSession,
        [(name, None, 0) for name in parent_keys],
        "key_column string, id bigint, count bigint",
    )
    valid_ids = [
        ids.toDF("id").select(
            F.lit(name).alias("key_column"), "id", F.lit(True).alias("found")
        )
        for name, ids in parent_keys.items()
    ]
    joined = counts.unionByName(zero_counts).join(
        reduce(DataFrame.unionByName, valid_ids), ["key_column", "id"], "left"
    )
    return joined.withColumn(
        "is_orphan", F.col("id").isNotNull() & F.col("found").isNull()
    ).drop("found")


def flow_foreign_keys(dimensions: Dimensions) -> dict[str, DataFrame]:
    """Map each foreign key of the flow fact table to its valid ids, for :func:`validate_foreign_keys`."""
    return {
        dimension.id_column: table.select(dimension.id_column)
        for dimension, table in dimensions.items()
    }


def sanity_counts(facts: DataFrame, labels: DataFrame, days: DataFrame) -> DataFrame:
    """Rank fact counts by label, binary label and capture session, aggregating before the dimension joins."""
    counts = facts.groupBy("label_id", "day_id").count()
    joined = counts.join(labels, "label_id", "left").join(days, "day_id", "left")
    members = joined.unpivot(
        "count", ["label", "binary_label", "source_day"], "breakdown", "member"
    ).dropna()
    totals = members.groupBy("breakdown", "member").agg(F.sum("count").alias("flows"))
    rank_window = Window.partitionBy("breakdown").orderBy(F.desc("flows"), "member")
    return totals.withColumn("flow_rank", F.row_number().over(rank_window))


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return row counts before and after a change, and the resulting total flow duration, per ``day_id``."""
    before_rows = before.selectExpr(
        "day_id", "false AS is_after", "0D AS flow_duration"
    )
    after_rows = after.selectExpr("day_id", "true AS is_after", "flow_duration")
    return (
        before_rows.unionByName(after_rows)
        .groupBy("day_id")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
            F.coalesce(F.sum("flow_duration"), F.lit(0.0)).alias("duration_after"),
        )
    )


def _fact_types(id_column: str) -> dict[str, str]:
    return {**dict.fromkeys((id_column, *ID_COLUMNS), "bigint"), **COLUMN_TYPES}


def _prepare_lookups(dimensions: Dimensions) -> Dimensions:
    """Broadcast each dimension that is small enough, to avoid shuffling on heavily skewed join keys."""
    tables = list(dimensions.values())
    row_counts = run_concurrently(
        tables[0].sparkSession, *(table.count for table in tables)
    )
    return dict(zip(dimensions, map(broadcast_if_small, tables, row_counts)))


def _member_columns(dimension: Dimension) -> list[Column]:
    attribute = (
        F.col("binary_label") if dimension == LABEL else F.lit(None).cast("string")
    )
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.columns[0]).alias("member"),
        attribute.alias("binary_label"),
    ]
