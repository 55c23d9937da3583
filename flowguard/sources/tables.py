"""Batch and streaming readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a file stream using its existing schema. New files are picked up as they arrive."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file stream source rejects a single file path, so use a glob that matches only this table.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
