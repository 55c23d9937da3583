"""Storage for named Parquet tables and CSV exports on any file system that Spark can write to."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flowguard.runtime import run_concurrently, local_frame, run_with_metrics
from flowguard.schema import MEASURES
from flowguard.session import get_checkpoint_dir
from flowguard.sources.csv_files import WRITE_OPTIONS
from flowguard.sources.paths import list_committed_folders, contains_non_spark_files


@dataclass(frozen=True)
class TableStore:
    """A job's output directory. Jobs overwrite only their own tables under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Self:
        """Create an empty store under the session's shared checkpoint directory."""
        return cls(
            spark, f"{get_checkpoint_dir(spark)}/flowguard/{prefix}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replaceable_path(self, name: str) -> str:
        """Return the table path, raising if it contains non-Spark files that an overwrite would delete."""
        if contains_non_spark_files(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} holds files that no job wrote, so it is not replaced."
            )
        return self.path(name)

    def child(self, name: str) -> Self:
        return type(self)(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Check whether the table has a committed write."""
        return bool(list_committed_folders(self.spark, self.path(name)))

    def finished_partitions(self, name: str, column: str) -> list[int]:
        """Return the partition values committed by :meth:`replace_partition`, in ascending order."""
        partition_dirs = list_committed_folders(
            self.spark, self.path(f"{name}/{column}=*")
        )
        return sorted(
            int(partition_dir.partition("=")[2]) for partition_dir in partition_dirs
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Partitioned tables need ``schema`` to type the partition column and be readable when empty."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back."""
        _parquet_writer(df, partition_by).parquet(
            self.replaceable_path(name), mode="overwrite"
        )
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently with :meth:`write`."""
        written_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written_dfs))

    def prepare_append(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table if it does not exist. Call this before reading it to decide what to append.

        A killed job leaves committed task files hidden in the table, and the next append publishes
        them along with its own. An empty append makes them visible first, which prevents duplicate writes.
        """
        self.append(name, local_frame(self.spark, [], schema), partition_by)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        _parquet_writer(df, partition_by).parquet(self.path(name), mode="append")

    def replace_partition(
        self,
        name: str,
        column: str,
        value: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Idempotently overwrite one partition with ``df``, even if ``df`` is empty."""
        return self.write(f"{name}/{column}={value:d}", df.drop(column), partition_by)

    def swap_partitions(self, name: str, column: str, df: DataFrame) -> int:
        """Write ``df`` using dynamic partition overwrite and return the number of rows written.

        Spark writes to a staging directory and replaces the partitions only after all tasks succeed,
        so a failure leaves the existing rows unchanged.
        """
        make_writer = partial(
            _parquet_writer, partition_by=[column], overwrite="dynamic"
        )
        path = self.replaceable_path(name)
        return run_with_metrics(
            df, lambda observed: make_writer(observed).parquet(path, mode="overwrite")
        )[1]["rows"]

    def export_csv(self, name: str, df: DataFrame, header: bool = True) -> str:
        """Overwrite a directory of CSV part files and return its path."""
        df.write.options(**WRITE_OPTIONS).csv(
            self.replaceable_path(name), mode="overwrite", header=header
        )
        return self.path(name)


def _parquet_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite: str = "static"
) -> DataFrameWriter:
    # Dictionary encoding the measure columns takes nearly half of the write time and reduces size by less than 10%.
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name in set(MEASURES).intersection(df.columns)
    }
    return df.write.options(partitionOverwriteMode=overwrite, **options).partitionBy(
        *partition_by
    )
