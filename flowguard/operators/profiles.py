"""Traffic summary statistics used to choose signature rules and their thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.functions.arrays import double_array, string_array
from flowguard.operators.quantiles import approximate_quantiles, grouped_quantiles
from flowguard.runtime import checkpoint
from flowguard.schema import ATTACK, FEATURES

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
PERCENTILE_ERROR = 0.002


def hourly_profile(flows: DataFrame) -> DataFrame:
    """Count flows per session, hour and class, with each count's share of its hour and of its class."""
    hour = F.hour("flow_timestamp").alias("hour_of_day")
    counts = flows.groupBy("source_day", hour, "label").agg(F.count("*").alias("flows"))
    partition_keys = {
        "share_of_hour": ("source_day", "hour_of_day"),
        "share_of_label": ("label",),
    }
    return counts.withColumns(
        {
            name: F.col("flows") / F.sum("flows").over(Window.partitionBy(*keys))
            for name, keys in partition_keys.items()
        }
    )


def port_profile(flows: DataFrame) -> DataFrame:
    """Return flow and attack counts, most frequent attack, median duration and p95 byte rate per destination port."""
    port_columns = ["destination_port", "port_group"]
    flows = checkpoint(
        flows.select(
            *port_columns, "label", "binary_label", "flow_duration", "flow_bytes_s"
        )
    )

    attack_label = F.when(F.col("binary_label") == ATTACK, F.col("label")).alias(
        "attack"
    )
    is_attack = F.col("attack").isNotNull()
    class_counts = flows.groupBy(*port_columns, attack_label).count()
    port_counts = class_counts.groupBy(*port_columns).agg(
        F.sum("count").alias("flows"),
        F.sum(F.when(is_attack, F.col("count")).otherwise(0)).alias("attack_flows"),
        F.min_by(
            "attack", F.when(is_attack, F.struct(-F.col("count"), "attack"))
        ).alias("top_attack"),
    )
    quantiles = grouped_quantiles(
        flows, ["flow_duration", "flow_bytes_s"], [0.5, 0.95], by=["destination_port"]
    )
    port_quantiles = quantiles.groupBy("destination_port").agg(
        F.max(F.when(F.col("feature") == "flow_duration", F.col("quantiles")[0])).alias(
            "median_duration"
        ),
        F.max(F.when(F.col("feature") == "flow_bytes_s", F.col("quantiles")[1])).alias(
            "p95_bytes_s"
        ),
    )
    return port_counts.join(port_quantiles, "destination_port", "left")


def feature_profile(flows: DataFrame) -> DataFrame:
    """Compute exact moments and range, and approximate percentiles, per class and numeric feature."""
    unpivoted = flows.select(
        "label", F.posexplode(double_array(FEATURES)).alias("position", "value")
    )
    stats = unpivoted.groupBy("label", "position").agg(
        F.count("value").alias("value_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean_value"),
        # Merging partial means introduces rounding error in the standard deviation of a constant feature.
        F.expr(
            "if(count(value) > 1 AND min(value) = max(value), 0D, stddev_samp(value))"
        ).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stats = stats.withColumn("feature", string_array(FEATURES)[F.col("position")]).drop(
        "position"
    )
    percentiles = approximate_quantiles(
        flows, FEATURES, list(PERCENTILES.values()), ["label"], PERCENTILE_ERROR
    )
    percentile_columns = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(PERCENTILES)
    ]
    return stats.join(
        percentiles.select("label", "feature", *percentile_columns),
        ["label", "feature"],
    )
