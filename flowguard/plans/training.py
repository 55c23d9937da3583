"""Train and evaluate the three detectors.

Each detector has its own preprocessing. The rules need unscaled values; the isolation forest needs scaled
features with outliers preserved; the classifier needs encoded categories and balanced classes.
The train/test split always comes first to prevent data leakage.
"""

import logging
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.detectors import signatures
from flowguard.detectors.boosting import FULL_SCHEDULE, BoostedClassifier
from flowguard.detectors.boosting_steps import BoostingSettings
from flowguard.detectors.isolation_forest import (
    IsolationForest,
    anomaly_label,
    attack_share,
)
from flowguard.functions.flows import is_labelled
from flowguard.operators import balancing
from flowguard.operators.preparation import (
    HOUR,
    LabelEncoder,
    FeaturePreprocessor,
    RobustScaler,
    class_sizes,
    observe_null_columns,
    with_hour_of_day,
)
from flowguard.operators.split import TEST, sides, split_overlap, with_split
from flowguard.plans.exports import (
    COMPARISON_FILE,
    export_evaluation,
    export_importances,
    with_summary_headings,
)
from flowguard.runtime import checkpoint, run_concurrently
from flowguard.schema import (
    ANOMALY,
    BINARY_LABEL_IDS,
    BOOSTED,
    FEATURES,
    SIGNATURES,
    STANDARD_CLASSES,
    SUMMARY_HEADINGS,
)
from flowguard.sources.metric_exports import SCORES, get_run_export_store
from flowguard.sources.store import TableStore

log = logging.getLogger(__name__)

MODELS_FOLDER = "models"
EXPORTS_FOLDER = "exports"
BALANCING_METHODS = ("borderline", "oversample_and_clean")


@dataclass(frozen=True)
class RunFolders:
    """Output locations for a training run's fitted models and evaluation exports."""

    models: TableStore
    exports: TableStore

    @classmethod
    def within(cls, store: TableStore, run_id: int = 1) -> Self:
        """Return the folders for ``run_id`` under ``store``."""
        return cls(
            store.child(f"{MODELS_FOLDER}/run_id={run_id:d}"),
            get_run_export_store(store.child(EXPORTS_FOLDER), run_id),
        )


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration. ``balancing`` is one of :data:`BALANCING_METHODS`.

    If ``contamination`` is set, the anomaly detector flags that fraction of the training flows instead of all
    flows with a positive score. The multiclass exports include ``listed_classes`` even if they have no flows.
    """

    boosting: BoostingSettings = FULL_SCHEDULE
    balancing: str = "borderline"
    contamination: float | None = None
    listed_classes: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.balancing not in BALANCING_METHODS:
            raise ValueError(
                f"Unknown balancing method {self.balancing!r}; choose from {BALANCING_METHODS}."
            )
        if self.contamination is not None and not 0 <= self.contamination <= 1:
            raise ValueError(
                f"contamination must be a share from 0 to 1, not {self.contamination}."
            )


DEFAULT_OPTIONS = TrainingOptions()


class DetectorResult(NamedTuple):
    """All flows with their split assignment and test set predictions, plus a one-row evaluation summary."""

    flows: DataFrame
    summary: DataFrame


def labelled_flows(flat_table: DataFrame) -> tuple[DataFrame, int]:
    """Return the flows with a usable training label, and their count."""
    total, labelled_count = flat_table.agg(
        F.count("*"), F.count_if(is_labelled())
    ).first()
    dropped = total - labelled_count
    log.info(
        "Dropped %d of %d flows (%.4f%%) without a usable label",
        dropped,
        total,
        100 * dropped / (total or 1),
    )
    return flat_table.filter(is_labelled()), labelled_count


def train_all(
    run: RunFolders, flat_table: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Train and evaluate all three detectors, then export and return the model comparison table."""
    flows, flow_count = labelled_flows(flat_table)

    def run_multiclass() -> list[DetectorResult]:
        split = with_split(flows)
        classifier_result = run_classifier(run, split, options)
        if unseen_labels := signatures.find_unknown_rule_labels(
            LabelEncoder.load(run.models).labels
        ):
            log.warning(
                "The rules can give labels that training never saw: %s", unseen_labels
            )
        rule_options = replace(
            options, listed_classes=(*options.listed_classes, *unseen_labels)
        )
        return [classifier_result, run_signatures(run, split, rule_options)]

    multiclass_results, anomaly_result = run_concurrently(
        flows.sparkSession,
        run_multiclass,
        lambda: run_anomaly_detector(run, with_split(flows, "binary_label"), options),
    )
    summaries = reduce(
        DataFrame.unionByName,
        (result.summary for result in (*multiclass_results, anomaly_result)),
    )
    run.exports.export_csv(
        COMPARISON_FILE, with_summary_headings(summaries).coalesce(1)
    )
    count_columns = [
        F.lit(flow_count).cast("long").alias("labelled_flows"),
        F.col("test_rows").alias("test_flows"),
    ]
    return summaries.select("model", "task", *count_columns, *SUMMARY_HEADINGS)


def run_signatures(
    run: RunFolders, split: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> DetectorResult:
    """Tune the rules on the training set and classify the test set, given a split stratified by label.

    Evaluation uses the run's saved class list, falling back to the standard classes.
    """
    known_classes = (
        LabelEncoder.load(run.models).labels
        if run.models.has(LabelEncoder.TABLE)
        else STANDARD_CLASSES
    )
    classes = [*known_classes, *options.listed_classes]
    if missing := signatures.find_unknown_rule_labels(classes):
        raise ValueError(
            f"The class list lacks {missing}, which the signature rules can give."
        )

    thresholds = signatures.tune_thresholds(sides(split)[0])
    thresholds.save(run.models)
    prediction = F.when(F.col("split") == TEST, F.col("predicted_label")).alias(
        "predicted_label"
    )
    flows = signatures.apply_rules(split, thresholds).select(
        "flow_id", "label", "split", *thresholds.tuned_columns(), prediction
    )
    return DetectorResult(
        flows,
        export_evaluation(
            run.exports, SIGNATURES, _predictions(flows, "label"), classes
        ),
    )


def run_anomaly_detector(
    run: RunFolders, split: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> DetectorResult:
    """Train the unsupervised isolation forest and score the test set, given a split stratified by binary label."""
    train, _ = sides(split)
    scaler, (attack_ratio,) = run_concurrently(
        split.sparkSession,
        partial(RobustScaler.fit, train),
        train.agg(attack_share()).first,
    )
    forest = IsolationForest.fit(train, scaler)
    if options.contamination is not None:
        forest = forest.with_contamination(train, options.contamination)

    def score_test_set(flows: DataFrame) -> DataFrame:
        score = forest.score(flows, only=F.col("split") == TEST)
        scored = flows.select(
            "flow_id", "binary_label", "split", score.alias("anomaly_score")
        )
        return checkpoint(
            scored.withColumn("predicted_label", anomaly_label(F.col("anomaly_score")))
        )

    flows, null_columns = observe_null_columns(split, FEATURES, score_test_set)
    log.info(
        "Attack ratio of the train flows: %.4f; columns filled with their median: %s",
        attack_ratio,
        null_columns,
    )
    predictions = _predictions(flows, "binary_label").select(
        "true_label", "predicted_label", "anomaly_score"
    )
    summary, _, _ = run_concurrently(
        split.sparkSession,
        lambda: export_evaluation(
            run.exports, ANOMALY, predictions, list(BINARY_LABEL_IDS)
        ),
        lambda: run.exports.export_csv(SCORES.file_name(ANOMALY), predictions),
        lambda: forest.save(run.models),
    )
    return DetectorResult(flows, summary)


def run_classifier(
    run: RunFolders, split: DataFrame, options: TrainingOptions = DEFAULT_OPTIONS
) -> DetectorResult:
    """Preprocess and balance the training set, fit the boosted classifier, and classify the test set.

    Expects a split stratified by label.
    """
    train, _ = sides(split)
    preprocessor, overlap = run_concurrently(
        split.sparkSession,
        partial(FeaturePreprocessor.fit, train),
        split_overlap(split).first,
    )
    log.info("Test flows that repeat a train flow's features: %s", overlap.asDict())

    def preprocess(flows: DataFrame) -> DataFrame:
        return checkpoint(
            flows.select(
                "flow_id", "label", "split", preprocessor.inputs(flows).alias("inputs")
            )
        )

    preprocessed, null_columns = observe_null_columns(
        with_hour_of_day(split), (*FEATURES, HOUR), preprocess
    )
    log.info("Columns filled with their train median: %s", null_columns)

    points = sides(preprocessed)[0].drop("split")
    if options.balancing == "borderline":
        balanced = oversample_borderline(points).balanced()
    else:
        balanced = oversample_and_flag_kept(points).filter("kept")
    classifier = BoostedClassifier.fit(
        balanced, preprocessor.input_names, options.boosting
    )
    predictions = classifier.predict(
        preprocessed, F.when(F.col("split") == TEST, F.col("inputs"))
    )
    flows = checkpoint(
        predictions.select("flow_id", "label", "split", "predicted_label", "confidence")
    )
    classes = [*classifier.classes.labels, *options.listed_classes]
    summary, *_ = run_concurrently(
        split.sparkSession,
        lambda: export_evaluation(
            run.exports, BOOSTED, _predictions(flows, "label"), classes
        ),
        lambda: export_importances(run.exports, classifier),
        partial(preprocessor.save, run.models),
        partial(classifier.save, run.models),
    )
    return DetectorResult(flows, summary)


def oversample_borderline(points: DataFrame) -> balancing.Oversampling:
    """Oversample minority classes near class boundaries, and log a warning for each that stays below its target."""
    oversampling = balancing.oversample(points, _compute_targets(points))
    _warn_of_shortfalls(oversampling.targets, oversampling.sizes_after())
    return oversampling


def oversample_and_flag_kept(points: DataFrame) -> DataFrame:
    """Return the original and synthetic points, with ``kept`` flagging those in the balanced set."""
    targets = _compute_targets(points)
    flagged = checkpoint(balancing.oversample_and_mark(points, targets))
    _warn_of_shortfalls(targets, class_sizes(flagged.filter("kept")))
    return flagged


def _compute_targets(points: DataFrame) -> balancing.ClassTargets:
    targets = balancing.choose_targets(points)
    log.info(
        "Oversampling targets: %s",
        {label: target.target for label, target in targets.items()},
    )
    return targets


def _warn_of_shortfalls(
    targets: balancing.ClassTargets, class_counts: dict[str, int]
) -> None:
    for label, target in targets.items():
        if class_counts.get(label, 0) < target.target:
            log.warning(
                "Class %r has %d of the %d flows asked for",
                label,
                class_counts.get(label, 0),
                target.target,
            )


def _predictions(flows: DataFrame, label_column: str) -> DataFrame:
    return sides(flows)[1].withColumnRenamed(label_column, "true_label")
