"""Feature preprocessing queries. All transformers are fitted on the labelled flows in the flat table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.preparation import (
    HOUR,
    LabelEncoder,
    MedianImputer,
    OneHotEncoder,
    FeaturePreprocessor,
    RobustScaler,
    with_hour_of_day,
)
from flowguard.operators.split import overlap, stack_sides, with_split
from flowguard.plans.reporting import write_report
from flowguard.plans.training import labelled_flows
from flowguard.queries.common import (
    FLAT_FLOW_COLUMNS,
    holdout_flows,
    select_output_columns,
    read_train_flows,
)
from flowguard.schema import FEATURES
from flowguard.sources.store import TableStore
from flowguard.sources.tables import read_table

log = logging.getLogger(__name__)


def load_training_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labelled flows, replacing the timestamp with the hour of day."""
    flows, _ = labelled_flows(read_table(spark, folder, "typed_flows"))
    return select_output_columns(
        with_hour_of_day(flows),
        "flow_id",
        *(name for name in FLAT_FLOW_COLUMNS if name != "flow_timestamp"),
        HOUR
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign flows to a reproducible random 80/20 train/test split, stratified by label."""
    return with_split(read_train_flows(spark, folder).select("flow_id", "label"))


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the holdout flows whose features exactly match those of a training flow."""
    return overlap(read_train_flows(spark, folder), holdout_flows(spark, folder))


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each holdout flow's protocol and port group using the categories seen in training."""
    return OneHotEncoder.fit(read_train_flows(spark, folder)).encode(
        holdout_flows(spark, folder), ["flow_id"]
    )


def fit_robust_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a robust scaler using each feature's exact median and interquartile range."""
    return RobustScaler.fit(read_train_flows(spark, folder)).save(
        TableStore.scratch(spark, "scaler")
    )


def approx_robust_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a robust scaler using approximate quantiles, which takes one pass instead of two."""
    return RobustScaler.fit(read_train_flows(spark, folder), exact=False).save(
        TableStore.scratch(spark, "scaler")
    )


def apply_robust_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a scaler on the training set, save and reload it, and scale the holdout features."""
    store = TableStore.scratch(spark, "scaler")
    RobustScaler.fit(read_train_flows(spark, folder)).save(store)
    return holdout_flows(spark, folder).select(
        "flow_id", RobustScaler.load(store).scaled().alias("features")
    )


def impute_train_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Write the train and test sets with nulls imputed from training medians, and return the imputed values."""
    train = with_hour_of_day(read_train_flows(spark, folder))
    test = with_hour_of_day(holdout_flows(spark, folder))
    imputer = MedianImputer.fit(train, test, (*FEATURES, HOUR))
    log.info("Medians used for filling: %s", imputer.medians)
    flows = stack_sides(train, test)
    TableStore.scratch(spark, "imputed").write("filled_flows", imputer.fill(flows))
    return imputer.filled_cells(flows, ["dataset", "flow_id"])


def encode_class_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the holdout labels as training class indices, then decode them with the saved encoder."""
    store = TableStore.scratch(spark, "classes")
    encoder = LabelEncoder.fit(read_train_flows(spark, folder))
    encoder.save(store)
    class_index = encoder.encode(F.col("label")).alias("class_index")
    encoded = holdout_flows(spark, folder).select("flow_id", "label", class_index)
    unseen_labels = encoded.filter("class_index IS NULL").groupBy("label").count()
    write_report(
        store, "unseen_labels", "Never seen in training", unseen_labels, logging.WARNING
    )
    return encoded.withColumn(
        "decoded_label", LabelEncoder.load(store).decode(F.col("class_index"))
    )


def classifier_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the preprocessor, and return the encoded, scaled and imputed train and test features."""
    train = read_train_flows(spark, folder)
    preprocessor = FeaturePreprocessor.fit(train)
    preprocessor.save(TableStore.scratch(spark, "preparation"))
    flows = stack_sides(train, holdout_flows(spark, folder))
    feature_columns = preprocessor.parts(flows)
    return flows.withColumns(feature_columns).select(
        "dataset", "flow_id", "label", *feature_columns
    )


def align_upload_features(spark: SparkSession, folder: str) -> DataFrame:
    """Align uploaded flows to the models' feature schema, handling missing and extra columns."""
    uploads = read_table(spark, folder, "upload_flows")
    feature_columns = FeaturePreprocessor.fit(read_train_flows(spark, folder)).parts(
        uploads, upload=True
    )
    return uploads.withColumns(feature_columns).select("flow_id", *feature_columns)
