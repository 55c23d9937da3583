"""Data quality reports on how cleaning affects the staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.flows import normalise_label
from flowguard.functions.parsing import (
    is_decimal,
    parse_day_first_timestamp,
    parse_integer,
    is_non_finite_literal,
    trim_to_null,
)
from flowguard.operators import cleaning
from flowguard.runtime import local_frame
from flowguard.schema import COLUMN_TYPES, PORTS

CAST_OUTCOMES = ("missing", "converted", "non_finite", "malformed")


def count_cast_outcomes(staged: DataFrame) -> DataFrame:
    """Count the missing, converted, non-finite and malformed values in each cast column."""
    column_names = list(COLUMN_TYPES)
    unpivoted = staged.selectExpr(
        f"posexplode(array({', '.join(column_names)})) AS (position, text)"
    )
    position = F.col("position")
    is_castable = (
        F.when(
            position.isin([column_names.index(port) for port in PORTS]),
            parse_integer("text").isNotNull(),
        )
        .when(
            position == column_names.index("flow_timestamp"),
            parse_day_first_timestamp("text").isNotNull(),
        )
        .otherwise(is_decimal(F.col("text")))
    )
    outcome = (
        F.when(is_castable, CAST_OUTCOMES.index("converted"))
        .when(trim_to_null("text").isNull(), CAST_OUTCOMES.index("missing"))
        .when(is_non_finite_literal("text"), CAST_OUTCOMES.index("non_finite"))
        .otherwise(CAST_OUTCOMES.index("malformed"))
    )
    counts = unpivoted.groupBy("position", outcome.alias("outcome")).count()
    column_lookup = local_frame(
        staged.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    totals = [
        F.sum(F.when(F.col("outcome") == i, F.col("count")).otherwise(0)).alias(name)
        for i, name in enumerate(CAST_OUTCOMES)
    ]
    return (
        column_lookup.join(counts, "position", "left")
        .groupBy("column_name")
        .agg(*totals)
    )


def summarise_clock_repair(repaired: DataFrame) -> DataFrame:
    """Return each session's shifted flow count and hour range before and after clock repair, sorted by session name."""
    hour_before = F.hour("recorded_at")
    hour_after = F.hour("flow_timestamp")
    summary = repaired.groupBy("source_day").agg(
        F.count("recorded_at").alias("total_flows"),
        F.count_if("shifted").alias("rows_to_shift"),
        F.min(hour_before).alias("min_hour_before"),
        F.max(hour_before).alias("max_hour_before"),
        F.min(hour_after).alias("min_hour"),
        F.max(hour_after).alias("max_hour"),
    )
    return summary.filter(F.col("total_flows") > 0).orderBy("source_day")


def find_protocol_collisions(repaired: DataFrame) -> DataFrame:
    """Find flows whose records share a deduplication key but have different protocols."""
    records = repaired.select(*cleaning.FLOW_KEY, "protocol", "record_id").distinct()
    flows = records.groupBy(*cleaning.FLOW_KEY).agg(
        F.min("record_id").alias("kept_record_id"),
        F.min_by("protocol", "record_id").alias("kept_protocol"),
        F.sort_array(F.collect_set("protocol")).alias("protocols"),
        F.count("*").alias("records"),
    )
    return flows.filter(F.size("protocols") > 1).drop(*cleaning.FLOW_KEY)


def count_label_variants(staged: DataFrame) -> DataFrame:
    """Return each raw label in staging with its normalised label and row count."""
    variants = (
        staged.groupBy(trim_to_null("label").alias("raw_label"))
        .agg(F.count("*").alias("flows"))
        .dropna()
    )
    return variants.select(
        "raw_label", normalise_label(F.col("raw_label")).alias("label"), "flows"
    )


def count_rows_by_stage(staged: DataFrame) -> DataFrame:
    """Count the rows retained and removed by each cleaning stage in a single pass."""
    totals = cleaning.stage_totals()
    screened = cleaning.screen_flows(cleaning.keep_measures(staged))
    stages = list(totals)
    stage_structs = [
        f"struct({stage_no} AS stage_no, '{stage}' AS stage, {stage} AS rows_left, {previous} - {stage} AS rows_removed)"
        for stage_no, (previous, stage) in enumerate(
            zip([stages[0], *stages], stages), start=1
        )
    ]
    stage_counts = screened.agg(
        *(total.alias(stage) for stage, total in totals.items())
    )
    return stage_counts.selectExpr(f"inline(array({', '.join(stage_structs)}))")
