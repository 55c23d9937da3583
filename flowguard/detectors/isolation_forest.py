"""Unsupervised anomaly detection with an isolation forest (Liu, Ting and Zhou 2008).

Anomalous flows take fewer random splits to isolate than normal ones. Each tree is built from a
small sample, so Spark draws all samples in one scan and builds the trees in parallel.
"""

import math
from collections import deque
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.detectors.trees import (
    NODE_SCHEMA,
    Tree,
    make_batch_scorer,
    check_model_size,
    load_trees,
    tree_to_table,
    save_trees,
    trees_from_table,
)
from flowguard.functions.numeric import SEED, uniform
from flowguard.functions.vectors import to_matrix
from flowguard.operators.preparation import RobustScaler
from flowguard.operators.quantiles import column_quantiles
from flowguard.operators.ranking import top_n_per_group
from flowguard.runtime import checkpoint, run_concurrently
from flowguard.schema import ATTACK, BENIGN
from flowguard.sources.artifacts import load_rows, save_rows
from flowguard.sources.store import TableStore

_EULER_GAMMA = 0.5772


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest with its scaler and the raw-score threshold for flagging anomalies.

    Only numeric features are used: a rare category or hour is too easy to isolate and causes false
    positives. Each leaf stores its path length, normalised by the average for the sample size.
    """

    scaler: RobustScaler
    trees: tuple[Tree, ...]
    threshold: float = 0.0

    FOLDER = "isolation_forest"

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        scaler: RobustScaler,
        trees: int = 100,
        sample_size: int = 256,
        seed: int = SEED,
    ) -> Self:
        """Fit on flows with a unique ``flow_id``. Labels are ignored."""
        check_model_size(trees, math.ceil(math.log2(sample_size)))
        row_count = train_df.count()
        if not row_count:
            raise ValueError("Cannot fit an isolation forest without flows.")

        def fit_tree(key: tuple, sample: pa.Table) -> pa.Table:
            tree_id = key[0].as_py()
            points = to_matrix(sample.sort_by("flow_id")["features"])
            return tree_to_table(
                tree_id,
                build_isolation_tree(points, np.random.default_rng([seed, tree_id])),
            )

        flows = train_df.select(
            "flow_id", scaler.filled(train_df.columns).alias("features")
        )
        samples = sample_flows_per_tree(flows, row_count, trees, sample_size, seed)
        return cls(
            scaler,
            trees_from_table(
                samples.groupBy("tree").applyInArrow(fit_tree, NODE_SCHEMA).toArrow()
            ),
        )

    def with_contamination(self, train_df: DataFrame, contamination: float) -> Self:
        """Return a copy with the threshold set to flag the ``contamination`` fraction of training flows."""
        scores = checkpoint(
            train_df.select(
                replace(self, threshold=0.0).score(train_df).alias("raw_score")
            )
        )
        return replace(self, threshold=compute_anomaly_threshold(scores, contamination))

    def score(self, flows: DataFrame, only: Column | None = None) -> Column:
        """Return the raw score (-0.5 to 0.5) minus the threshold, or null for rows that do not satisfy ``only``."""
        trees = self.trees
        features = self.scaler.filled(flows.columns)
        path_length_udf = make_batch_scorer(
            lambda columns: sum(tree.predict(columns) for tree in trees) / len(trees)
        )
        path_length = path_length_udf(
            features if only is None else F.when(only, features)
        )[0]
        return F.pow(2.0, -path_length) - 0.5 - self.threshold

    def save(self, store: TableStore) -> None:
        model_store = store.child(self.FOLDER)
        run_concurrently(
            store.spark,
            lambda: self.scaler.save(model_store),
            lambda: save_trees(model_store, "trees", self.trees),
            lambda: save_rows(
                model_store, "threshold", [(self.threshold,)], "threshold double"
            ),
        )

    @classmethod
    def load(cls, store: TableStore) -> Self:
        model_store = store.child(cls.FOLDER)
        return cls(
            *run_concurrently(
                store.spark,
                lambda: RobustScaler.load(model_store),
                lambda: load_trees(model_store, "trees"),
                lambda: load_rows(model_store, "threshold")[0][0],
            )
        )


def anomaly_label(score: Column) -> Column:
    """Return ATTACK for a positive score, BENIGN for any other score, and null if the score is null."""
    return F.when(score > 0, ATTACK).when(score <= 0, BENIGN)


def attack_share() -> Column:
    """Return an aggregate expression for the fraction of non-benign flows, which estimates the contamination."""
    return F.avg((F.col("binary_label") != BENIGN).cast("double"))


def compute_anomaly_threshold(train_scores: DataFrame, contamination: float) -> float:
    """Return the ``1 - contamination`` quantile of the training flows' ``raw_score``."""
    return column_quantiles(train_scores, ["raw_score"], [1 - contamination])[
        "raw_score"
    ].values[0]


def average_path_length(size: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``size`` points."""
    return (
        float(size - 1)
        if size <= 2
        else 2 * (math.log(size - 1) + _EULER_GAMMA) - 2 * (size - 1) / size
    )


def build_isolation_tree(points: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build a tree by splitting random non-constant features uniformly at random, up to a balanced tree's depth."""
    max_depth = math.ceil(math.log2(len(points)))
    avg_length = average_path_length(len(points))
    nodes, queue = [], deque([(points, 0)])
    while queue:
        rows, depth = queue.popleft()
        candidate_features = (
            np.flatnonzero((rows != rows[0]).any(axis=0)) if depth < max_depth else ()
        )
        if not len(candidate_features):
            nodes.append(
                (
                    0,
                    np.inf,
                    len(nodes),
                    [
                        (
                            (depth + average_path_length(len(rows))) / avg_length
                            if avg_length
                            else 1.0
                        )
                    ],
                )
            )
            continue
        feature = candidate_features[rng.integers(len(candidate_features))]
        values = rows[:, feature]
        low = values.min()
        high = values.max()
        fraction = rng.random()
        threshold = min(
            max(low * (1 - fraction) + high * fraction, low), math.nextafter(high, low)
        )
        nodes.append((feature, threshold, len(nodes) + len(queue) + 1, [0.0]))
        queue += [
            (rows[values <= threshold], depth + 1),
            (rows[values > threshold], depth + 1),
        ]
    return Tree(*map(np.array, zip(*nodes)))


def sample_flows_per_tree(
    flows: DataFrame, row_count: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``min(sample_size, row_count)`` random flows per tree.

    Cross joining all flows with all trees would multiply the row count. Samples are instead drawn
    from a random pool just large enough to supply each tree with distinct flows.
    """
    oversample_size = 2 * sample_size + 64
    pool_size = min(row_count, trees * sample_size + oversample_size)
    pool = flows.filter(uniform(seed, "pool", "flow_id") < pool_size / row_count)
    candidates = pool.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    )
    rand_key = uniform(seed, "sample", "flow_id", "tree")
    return top_n_per_group(
        candidates.filter(rand_key < oversample_size / pool_size),
        "sample_no",
        ["tree"],
        [rand_key],
        sample_size,
    )
