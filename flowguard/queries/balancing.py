"""Nearest-neighbour and class balancing queries over the preprocessed training flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators import balancing, neighbours
from flowguard.operators.preparation import FeaturePreprocessor
from flowguard.plans import training
from flowguard.plans.reporting import write_report
from flowguard.queries.common import read_train_flows
from flowguard.runtime import checkpoint, local_frame
from flowguard.sources.store import TableStore

_NEIGHBOUR_COLUMNS = ("flow_id", "neighbour_rank", "neighbour_id", "distance")
_BALANCED_TABLE = "balanced_flows"


def oversampling_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the minority classes to oversample and their target sizes."""
    return balancing.compute_class_targets(read_train_flows(spark, folder))


def minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact ten nearest neighbours, across all classes, of each flow in a class to be oversampled."""
    points = _points(spark, folder)
    nearest = neighbours.find_exact_neighbours(
        points, 10, balancing.has_target(balancing.choose_targets(points))
    )
    return nearest.select(
        *_NEIGHBOUR_COLUMNS,
        (F.col("label") == F.col("neighbour_label")).alias("same_class"),
    )


def borderline_danger_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each minority-class flow as safe, borderline or noise."""
    points = _points(spark, folder)
    return balancing.classify_borderline_points(
        points, balancing.choose_targets(points)
    )


def borderline_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Apply borderline oversampling, write the balanced training set, and return the synthetic flows."""
    oversampling = training.oversample_borderline(_points(spark, folder))
    TableStore.scratch(spark, "balanced").write(
        _BALANCED_TABLE, oversampling.balanced()
    )
    return oversampling.synthetic.withColumnRenamed("inputs", "features")


def oversampling_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minority class's shortfall against its target size after borderline oversampling."""
    oversampling = training.oversample_borderline(_points(spark, folder))
    sizes_after = oversampling.sizes_after()
    rows = [
        (
            label,
            size_before,
            target,
            oversampling.seeds.get(label, 0),
            sizes_after[label],
            target - sizes_after[label],
        )
        for label, (size_before, target) in oversampling.targets.items()
    ]
    count_columns = (
        "flows_before",
        "target",
        "danger_flows",
        "flows_after",
        "shortfall",
    )
    return local_frame(
        spark,
        rows,
        ", ".join(["label string", *(f"{name} bigint" for name in count_columns)]),
    )


def approx_flow_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find three approximate nearest neighbours of each training flow, without comparing all pairs."""
    return neighbours.find_nearest_neighbours(
        _points(spark, folder), 3, reach=neighbours.APPROXIMATE
    ).select(*_NEIGHBOUR_COLUMNS)


def edited_neighbour_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Apply edited nearest neighbours (ENN), flagging flows whose label agrees with their three nearest as ``kept``."""
    flagged = checkpoint(balancing.mark_enn_kept(_points(spark, folder)).drop("inputs"))
    class_counts = flagged.groupBy("label").agg(
        F.count("*").alias("before"), F.count_if("kept").alias("after")
    )
    write_report(
        TableStore.scratch(spark, "cleaning"),
        "class_sizes",
        "Neighbour cleaning",
        class_counts,
    )
    return flagged


def oversample_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the oversampled and cleaned training set, and return every point with its ``kept`` flag."""
    flagged = training.oversample_and_flag_kept(_points(spark, folder))
    TableStore.scratch(spark, "balanced").write(
        _BALANCED_TABLE, flagged.filter("kept").drop("kept")
    )
    return flagged.select(
        "label", "flow_id", "synthetic_no", "seed_id", "neighbour_id", "step", "kept"
    )


def _points(spark: SparkSession, folder: str) -> DataFrame:
    train = read_train_flows(spark, folder)
    return FeaturePreprocessor.fit(train).points(train)
