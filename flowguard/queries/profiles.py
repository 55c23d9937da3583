"""Queries that profile traffic by hour, port and class."""

from pyspark.sql import DataFrame, SparkSession

from flowguard.operators import cleaning, profiles
from flowguard.queries.common import read_train_flows
from flowguard.sources.tables import read_table


def hourly_attack_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly distribution of each traffic class."""
    return profiles.hourly_profile(read_train_flows(spark, folder))


def port_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the cleaned flows by destination port, for tuning port-specific rules."""
    staged = cleaning.keep_measures(
        read_table(spark, folder, "raw_flows"), "flow_bytes_s"
    )
    return profiles.port_profile(cleaning.clean_flows(staged))


def class_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class summary statistics for each numeric feature, for choosing rule thresholds."""
    return profiles.feature_profile(read_train_flows(spark, folder))
