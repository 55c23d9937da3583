"""Input readers and output column definitions shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.flows import is_labelled
from flowguard.operators import star
from flowguard.schema import MEASURES, PORTS
from flowguard.sources.tables import read_table

FLOW_COLUMNS = (*PORTS, "protocol", "flow_timestamp", "measures")
FLAT_FLOW_COLUMNS = (*FLOW_COLUMNS, "label", "binary_label", "port_group", "source_day")
FACT_COLUMNS = (*star.ID_COLUMNS, *PORTS, "flow_timestamp", "measures")

_STORED_DIMENSIONS = {
    star.LABEL: "stored_labels",
    star.DAY: "stored_days",
    star.PORT_GROUP: "stored_port_groups",
    star.PROTOCOL: "stored_protocols",
}


def select_output_columns(flows: DataFrame, *columns: str) -> DataFrame:
    """Select output columns. 'measures' packs the 76 measures into an array; timestamps use the session time zone."""
    column_exprs = {
        name: F.col(name).cast("timestamp")
        for name, dtype in flows.dtypes
        if dtype == "timestamp_ntz"
    }
    column_exprs["measures"] = F.expr(f"array({', '.join(MEASURES)}) AS measures")
    return flows.select(*(column_exprs.get(name, name) for name in columns))


def read_train_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled training flows from the flat table."""
    return read_table(spark, folder, "typed_flows").filter(is_labelled())


def holdout_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled holdout flows, which are never used for fitting."""
    return read_table(spark, folder, "holdout_flows").filter(is_labelled())


def read_stored_dimension(
    spark: SparkSession, folder: str, dimension: star.Dimension
) -> DataFrame:
    return read_table(spark, folder, _STORED_DIMENSIONS[dimension], dimension.schema)


def read_stored_dimensions(spark: SparkSession, folder: str) -> star.Dimensions:
    return {
        dimension: read_stored_dimension(spark, folder, dimension)
        for dimension in star.DIMENSIONS
    }
