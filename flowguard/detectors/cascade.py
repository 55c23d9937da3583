"""Three-stage detector cascade, cheapest first. Each stage scores only the flows left undecided by earlier stages."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.detectors.boosting import FULL_SCHEDULE, BoostedClassifier
from flowguard.detectors.boosting_steps import BoostingSettings
from flowguard.detectors.isolation_forest import IsolationForest
from flowguard.detectors.signatures import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    first_match,
    build_rule_conditions,
    rule_label,
)
from flowguard.functions.parsing import unique_name
from flowguard.operators import balancing
from flowguard.operators.preparation import FeaturePreprocessor
from flowguard.runtime import checkpoint, run_concurrently
from flowguard.schema import BENIGN
from flowguard.sources.store import TableStore

RULES_STAGE = "Rule-Based"
ANOMALY_STAGE = "Isolation Forest"
CLASSIFIER_STAGE = "XGBoost"
PREDICTION_COLUMNS = ("stage", "final_prediction", "rule_prediction", "anomaly_score")


@dataclass(frozen=True)
class CascadeModel:
    """The fitted preprocessor and models needed for scoring. Nothing is fitted on the flows being scored."""

    preparation: FeaturePreprocessor
    forest: IsolationForest
    classifier: BoostedClassifier

    def __post_init__(self) -> None:
        if [name for name, _ in self.classifier.gains] != self.preparation.input_names:
            raise ValueError(
                "The classifier was trained on other inputs than this preparation gives."
            )

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: BoostingSettings = FULL_SCHEDULE
    ) -> Self:
        """Fit the preprocessor and both models on labelled flows, with the same class balancing as a training run."""
        preprocessor = FeaturePreprocessor.fit(train_df)

        def fit_classifier() -> BoostedClassifier:
            points = checkpoint(preprocessor.points(train_df))
            balanced_df = balancing.oversample(
                points, balancing.choose_targets(points)
            ).balanced()
            return BoostedClassifier.fit(
                balanced_df, preprocessor.input_names, settings
            )

        fit_forest = partial(IsolationForest.fit, train_df, preprocessor.scaler)
        return cls(
            preprocessor,
            *run_concurrently(train_df.sparkSession, fit_forest, fit_classifier),
        )

    def score(
        self, flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> DataFrame:
        """Add :data:`PREDICTION_COLUMNS` to a batch or streaming DataFrame, row by row and without a shuffle.

        Flows that match a signature get its attack label. Of the rest, non-anomalous flows are labelled
        benign and anomalous flows go to the classifier, which may also predict benign.
        An input column whose name collides with a prediction column is renamed to ``input_<name>``.
        """
        for name in [
            name for name in flows.columns if name.lower() in PREDICTION_COLUMNS
        ]:
            flows = flows.withColumnRenamed(
                name, unique_name(f"input_{name}", flows.columns)
            )
        probability_column = unique_name("probabilities", flows.columns)
        rule_pred = F.col("rule_prediction")
        score = F.col("anomaly_score")
        inputs = self.preparation.inputs(flows, upload=True)
        scored_df = (
            flows.withColumn(
                "rule_prediction",
                rule_label(
                    first_match(build_rule_conditions(flows.columns, thresholds))
                ),
            )
            .withColumn(
                "anomaly_score", self.forest.score(flows, only=rule_pred == BENIGN)
            )
            .withColumn(
                probability_column,
                self.classifier.probabilities(F.when(score > 0, inputs)),
            )
        )
        prediction_exprs = {
            "stage": F.when(rule_pred != BENIGN, RULES_STAGE)
            .when(score > 0, CLASSIFIER_STAGE)
            .otherwise(ANOMALY_STAGE),
            "final_prediction": F.coalesce(
                self.classifier.most_probable(F.col(probability_column)), rule_pred
            ),
        }
        return scored_df.withColumns(prediction_exprs).drop(probability_column)

    def save(self, store: TableStore) -> None:
        components = (self.preparation, self.forest, self.classifier)
        run_concurrently(
            store.spark, *(partial(component.save, store) for component in components)
        )

    @classmethod
    def load(cls, store: TableStore) -> Self:
        """Load the artifacts from :meth:`save` or a training run; raise ``MissingArtifactError`` if any is missing."""
        components = (FeaturePreprocessor, IsolationForest, BoostedClassifier)
        return cls(
            *run_concurrently(
                store.spark,
                *(partial(component.load, store) for component in components),
            )
        )


def upload_summary(predictions: DataFrame) -> DataFrame:
    """Count total flows, flows decided by each stage and detected attacks per upload."""
    attack_count = F.count_if(F.col("final_prediction") != BENIGN).alias(
        "attacks_detected"
    )
    return predictions.groupBy("upload_id").agg(
        F.count("*").alias("total_flows"), *_stage_counts(), attack_count
    )


def summarise_predictions(predictions: DataFrame) -> DataFrame:
    """Count flows by upload, stage and final prediction, with each group's share of its upload."""
    counts = predictions.groupBy("upload_id", "stage", "final_prediction").agg(
        F.count("*").alias("flows")
    )
    return counts.withColumn(
        "share", F.col("flows") / F.sum("flows").over(Window.partitionBy("upload_id"))
    )


def compute_stage_accuracy(predictions: DataFrame) -> DataFrame:
    """Count the flows decided by each stage and the correct rule and classifier predictions per true label."""
    blocked_count, cleared_count, classified_count = _stage_counts()
    is_correct = F.col("final_prediction") == F.col("label")
    return predictions.groupBy("label").agg(
        F.count("*").alias("flows"),
        blocked_count,
        F.count_if(is_correct & (F.col("stage") == RULES_STAGE)).alias("rules_correct"),
        cleared_count,
        classified_count,
        F.count_if(is_correct & (F.col("stage") == CLASSIFIER_STAGE)).alias(
            "classifier_correct"
        ),
    )


def _stage_counts() -> list[Column]:
    aliases = {
        RULES_STAGE: "blocked_by_rules",
        ANOMALY_STAGE: "cleared_by_screen",
        CLASSIFIER_STAGE: "sent_to_classifier",
    }
    return [
        F.count_if(F.col("stage") == stage).alias(name)
        for stage, name in aliases.items()
    ]
