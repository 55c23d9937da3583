"""File system helpers that use the Hadoop FileSystem API to resolve paths the same way Spark does."""

import re

from pyspark.sql import DataFrame, SparkSession


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def list_committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the directories that match ``pattern`` and contain a ``_SUCCESS`` marker."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{pattern}/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob) or ()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def publish_partitions(spark: SparkSession, staging_dir: str, table_dir: str) -> None:
    """Move staged part files into the table's partitions. A retry moves only the remaining files."""
    file_system, part_glob = _resolve_hadoop_path(spark, f"{staging_dir}/*=*/part-*")
    for status in file_system.globStatus(part_glob) or ():
        source = status.getPath()
        _, target = _resolve_hadoop_path(
            spark, f"{table_dir}/{source.getParent().getName()}/{source.getName()}"
        )
        if not (
            file_system.mkdirs(target.getParent())
            and file_system.rename(source, target)
        ):
            raise OSError(f"Could not move {source.toString()} into {table_dir}.")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty ones. The list from the file index stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def contains_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a file or contains anything other than Spark part files, partitions and markers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    spark_entries = (
        file_system.globStatus(
            _resolve_hadoop_path(spark, f"{path}/{{part-*,*=*,_*,.*}}")[1]
        )
        or ()
    )
    return file_system.isFile(hadoop_path) or len(
        file_system.listStatus(hadoop_path)
    ) > len(spark_entries)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
