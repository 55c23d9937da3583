"""Training set balancing by oversampling minority classes with synthetic flows.

Implements SMOTE (Chawla et al. 2002), Borderline-SMOTE (Han, Wang and Mao 2005), and SMOTE-ENN, which is
SMOTE followed by edited nearest neighbours (Wilson 1972; Batista, Prati and Monard 2004).
Inputs follow the point schema described in :mod:`flowguard.operators.neighbours`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.arrays import string_array
from flowguard.functions.numeric import SEED, draw, uniform
from flowguard.operators.neighbours import (
    APPROXIMATE,
    find_exact_neighbours,
    find_nearest_neighbours,
)
from flowguard.operators.preparation import class_sizes
from flowguard.operators.ranking import with_row_numbers
from flowguard.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    materialize_lookup,
)


class ClassTarget(NamedTuple):
    """A class's original size and its target size after oversampling."""

    flows: int
    target: int

    @property
    def to_add(self) -> int:
        return self.target - self.flows


ClassTargets = Mapping[str, ClassTarget]


def compute_class_targets(
    flows: DataFrame, floor: int | None = 2_000, largest_share: float = 0.5
) -> DataFrame:
    """Compute each class's size (``flows``), oversampling ``target`` (null if not needed) and flows ``to_add``.

    Minority classes are oversampled to ``floor``, capped at ``largest_share`` of the majority class size.
    Use ``floor=None`` and ``largest_share=1`` to fully balance all classes. Classes are never undersampled.
    """
    sizes = flows.groupBy("label").agg(F.count("*").alias("flows"))
    target_size = F.least(
        F.floor(sizes.agg(F.max("flows")).scalar() * largest_share), F.lit(floor)
    )
    targets = sizes.withColumn(
        "target", F.when(target_size > F.col("flows"), target_size)
    )
    return targets.withColumn(
        "to_add", F.coalesce(F.col("target") - F.col("flows"), F.lit(0))
    )


def choose_targets(flows: DataFrame, **limits) -> dict[str, ClassTarget]:
    """Collect the non-null targets from :func:`compute_class_targets`, keyed by label."""
    targets = compute_class_targets(flows, **limits).dropna(subset="target")
    return {
        row.label: ClassTarget(row.flows, row.target)
        for row in sorted(collect_bounded(targets, "small classes"))
    }


def has_target(targets: ClassTargets) -> Column:
    return F.col("label").isin(list(targets))


@dataclass(frozen=True)
class Oversampling:
    """The result of :func:`oversample`.

    ``synthetic`` has the columns label, synthetic_no, seed_id, neighbour_id, step and inputs.
    ``seeds`` holds the number of seed points per class.
    """

    real: DataFrame
    synthetic: DataFrame
    targets: ClassTargets
    seeds: Mapping[str, int]

    def balanced(self) -> DataFrame:
        """Union the real points (``synthetic_no`` 0) with the synthetic points (null ``flow_id``)."""
        return self.real.withColumn("synthetic_no", F.lit(0)).unionByName(
            self.synthetic, allowMissingColumns=True
        )

    def sizes_after(self) -> dict[str, int]:
        """Return the actual size of each targeted class after oversampling."""
        synthetic_counts = class_sizes(self.synthetic)
        return {
            label: target.flows + synthetic_counts.get(label, 0)
            for label, target in self.targets.items()
        }


def classify_borderline_points(
    points: DataFrame, targets: ClassTargets, k: int = 10
) -> DataFrame:
    """Classify minority class points by their ``k`` nearest neighbours across all classes.

    The status is 'noise' if all neighbours belong to other classes, 'danger' if at least half do, otherwise 'safe'.
    """
    neighbours = find_exact_neighbours(points, k, has_target(targets))
    with_counts = _with_other_class_counts(
        points.filter(has_target(targets)).select("flow_id", "label"),
        _count_other_class_neighbours(neighbours),
    )
    other_class_count = F.col("other_class_neighbours")
    status = (
        F.when(other_class_count == k, "noise")
        .when(2 * other_class_count >= k, "danger")
        .otherwise("safe")
    )
    return with_counts.withColumn("status", status)


def oversample(
    points: DataFrame,
    targets: ClassTargets,
    borderline: bool = True,
    classmates: int = 3,
    seed: int = SEED,
) -> Oversampling:
    """Generate synthetic points with SMOTE to bring each class up to its target size.

    Each is interpolated between a random seed point and one of its ``classmates`` nearest same-class neighbours.
    With ``borderline``, only 'danger' points are used as seeds, so a class without any is left unchanged.
    Classes with a single point are always left unchanged.
    """
    eligible_targets = {
        label: target for label, target in targets.items() if target.flows > 1
    }
    minority_points = checkpoint(points.filter(has_target(eligible_targets)))

    def find_seeds() -> tuple[DataFrame, dict[str, int]]:
        seeds = (
            checkpoint(
                classify_borderline_points(points, targets).filter("status = 'danger'")
            )
            if borderline
            else minority_points
        )
        return seeds.select("flow_id", "label"), class_sizes(seeds)

    (seeds, seed_counts), neighbours = run_concurrently(
        points.sparkSession,
        find_seeds,
        lambda: checkpoint(
            find_nearest_neighbours(minority_points, classmates, same_class=True)
        ),
    )
    seeds = with_row_numbers(
        seeds, "seed_no", ["label"], ["flow_id"], max(seed_counts.values(), default=0)
    )
    class_specs = [
        (label, target.to_add, seed_counts[label], min(classmates, target.flows - 1))
        for label, target in eligible_targets.items()
        if label in seed_counts
    ]
    pairs = _sample_interpolation_params(points.sparkSession, class_specs, seed).join(
        seeds, ["label", "seed_no"]
    )
    pairs = pairs.join(
        neighbours.select("flow_id", "neighbour_rank", "neighbour_id"),
        ["flow_id", "neighbour_rank"],
    )
    return Oversampling(
        points, checkpoint(_interpolate(pairs, minority_points)), targets, seed_counts
    )


def mark_enn_kept(
    points: DataFrame, k: int = 3, unanimous: bool = True, reach: float = APPROXIMATE
) -> DataFrame:
    """Add a ``kept`` flag using the edited nearest neighbours (ENN) rule.

    A point is kept if all of its ``k`` nearest neighbours share its label, or a majority if ``unanimous`` is false.
    All points are evaluated at once, so a dropped point still counts as a neighbour.
    """
    # Few points have a neighbour of another class, so materialising those first can avoid shuffling the wide rows.
    other_class_counts = materialize_lookup(
        _count_other_class_neighbours(find_nearest_neighbours(points, k, reach=reach))
    )
    with_counts = _with_other_class_counts(points, other_class_counts)
    max_mismatches = 0 if unanimous else (k - 1) // 2
    return with_counts.withColumn(
        "kept", F.col("other_class_neighbours") <= max_mismatches
    ).drop("other_class_neighbours")


def oversample_and_mark(
    points: DataFrame, targets: ClassTargets, classmates: int = 5, seed: int = SEED
) -> DataFrame:
    """Apply the more aggressive SMOTE-ENN: standard SMOTE, then :func:`mark_enn_kept` on real and synthetic points."""
    balanced = oversample(
        points, targets, borderline=False, classmates=classmates, seed=seed
    ).balanced()
    max_id = points.agg(F.max("flow_id")).first()[0] or 0
    class_no = F.array_position(string_array(targets), F.col("label"))
    temp_id = (
        max_id + (F.col("synthetic_no").cast("long") - 1) * len(targets) + class_no
    )
    marked = mark_enn_kept(
        balanced.withColumn("flow_id", F.coalesce("flow_id", temp_id))
    )
    return marked.withColumn(
        "flow_id", F.when(F.col("synthetic_no") == 0, F.col("flow_id"))
    )


def _count_other_class_neighbours(neighbours: DataFrame) -> DataFrame:
    return (
        neighbours.filter(F.col("label") != F.col("neighbour_label"))
        .groupBy("flow_id")
        .count()
    )


def _with_other_class_counts(
    points: DataFrame, other_class_counts: DataFrame
) -> DataFrame:
    count = F.coalesce("count", F.lit(0)).cast("int")
    return (
        points.join(other_class_counts, "flow_id", "left")
        .withColumn("other_class_neighbours", count)
        .drop("count")
    )


def _sample_interpolation_params(
    spark: SparkSession, class_specs: list[tuple[str, int, int, int]], seed: int
) -> DataFrame:
    """Return one row per synthetic point, with a random seed point number, neighbour rank and interpolation step.

    Each class spec is a tuple of (label, points to add, seed point count, same-class neighbour count).
    """
    classes = F.array(*(F.struct(*map(F.lit, spec)) for spec in class_specs))
    classes = classes.cast(
        "array<struct<label: string, to_add: bigint, seeds: bigint, mates: int>>"
    )
    synthetic_ids = spark.range(
        1, 1 + max((to_add for _, to_add, _, _ in class_specs), default=0)
    )
    return (
        synthetic_ids.select("id", F.inline(classes))
        .filter("id <= to_add")
        .select(
            "label",
            F.col("id").cast("int").alias("synthetic_no"),
            (1 + F.pmod(draw(seed, "seed", "label", "id"), F.col("seeds"))).alias(
                "seed_no"
            ),
            (1 + F.pmod(draw(seed, "classmate", "label", "id"), F.col("mates"))).alias(
                "neighbour_rank"
            ),
            uniform(seed, "step", "label", "id").alias("step"),
        )
    )


def _interpolate(pairs: DataFrame, points: DataFrame) -> DataFrame:
    endpoints = pairs.join(points.selectExpr("flow_id", "inputs AS start"), "flow_id")
    endpoints = endpoints.join(
        points.selectExpr("flow_id AS neighbour_id", "inputs AS end"), "neighbour_id"
    )
    interpolation_expr = "zip_with(start, end, (a, b) -> a + step * (b - a)) AS inputs"
    return endpoints.selectExpr(
        "label",
        "synthetic_no",
        "flow_id AS seed_id",
        "neighbour_id",
        "step",
        interpolation_expr,
    )
