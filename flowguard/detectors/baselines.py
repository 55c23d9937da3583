"""Baseline Spark ML classifiers, trained on the boosted classifier's features to measure the gain from boosting."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.numeric import SEED
from flowguard.operators.preparation import LabelEncoder
from flowguard.runtime import checkpoint, run_concurrently, ensure_min_partitions


def default_estimators() -> dict[str, Estimator]:
    """Return the baseline estimators. Tree depth matches the boosted model to isolate the effect of boosting."""
    return {
        "logistic_regression": LogisticRegression(
            family="multinomial", maxIter=20, regParam=1e-4
        ),
        "decision_tree": DecisionTreeClassifier(maxDepth=8, seed=SEED),
        "random_forest": RandomForestClassifier(numTrees=20, maxDepth=8, seed=SEED),
    }


@dataclass(frozen=True)
class BaselineModels:
    """Fitted models keyed by name, with the label encoder that decodes their predictions."""

    classes: LabelEncoder
    models: dict[str, Model]

    @classmethod
    def fit(
        cls, points: DataFrame, estimators: dict[str, Estimator] | None = None
    ) -> Self:
        """Fit all estimators concurrently on a DataFrame with ``label`` and ``inputs`` columns."""
        estimators = estimators or default_estimators()
        encoder = LabelEncoder.fit(points)
        if not encoder.labels:
            raise ValueError("Cannot fit a classifier without labelled flows.")
        encoded_df = ensure_min_partitions(points).select(
            encoder.encode(F.col("label")), array_to_vector("inputs")
        )
        train_df = checkpoint(encoded_df.toDF("label", "features"))
        models = run_concurrently(
            points.sparkSession,
            *(partial(estimator.fit, train_df) for estimator in estimators.values())
        )
        return cls(encoder, dict(zip(estimators, models)))

    def predict(self, points: DataFrame) -> DataFrame:
        """Return one row per ``model`` and point with its ``predicted_label``, using a single scan."""
        scored_df = points.select(
            "flow_id", "label", array_to_vector("inputs").alias("features")
        )
        for name, model in self.models.items():
            output_params = {
                model.predictionCol: name,
                model.probabilityCol: "",
                model.rawPredictionCol: "",
            }
            scored_df = model.transform(scored_df, output_params)
        unpivoted_df = scored_df.unpivot(
            ["flow_id", "label"], list(self.models), "model", "class_no"
        )
        predicted_label = self.classes.decode(F.col("class_no").cast("int")).alias(
            "predicted_label"
        )
        return unpivoted_df.select("model", "flow_id", "label", predicted_label)
