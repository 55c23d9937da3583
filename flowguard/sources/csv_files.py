"""Options and reader for the quoted CSV files exchanged with users and external tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and preserve whitespace and microsecond timestamp precision.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
WRITE_OPTIONS = {**_DIALECT, "emptyValue": "", "lineSep": "\n"}
READ_OPTIONS = {**_DIALECT, "header": True, "multiLine": True}


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing if a header or value does not match ``schema``."""
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema, mode="FAILFAST", enforceSchema=False
    )
