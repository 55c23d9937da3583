"""File names, layouts and I/O helpers for a training run's CSV metric exports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.schema import (
    ANOMALY,
    BOOSTED,
    DETECTORS,
    REPORT_HEADINGS,
    SIGNATURES,
    SUMMARY_HEADINGS,
    Detector,
)
from flowguard.sources.store import TableStore
from flowguard.sources.text_files import TextFolder, split_into_lines


class ExportLayout(NamedTuple):
    """An export type and its required columns. Reports and confusion matrices also have a leading class column."""

    suffix: str
    detectors: tuple[Detector, ...]
    text_columns: tuple[str, ...] = ()
    number_columns: tuple[str, ...] = ()

    def file_name(self, detector: Detector) -> str:
        return f"{detector.key}_{self.suffix}.csv"

    @property
    def file_names(self) -> list[str]:
        return [self.file_name(detector) for detector in self.detectors]

    def matches(self) -> Column:
        return F.col("file_name").isin(self.file_names)

    def among(self, lines: DataFrame) -> DataFrame:
        """Filter ``lines`` to this layout. Partition pruning skips the other layouts."""
        return lines.filter(F.col("layout") == self.suffix)


SUMMARY = ExportLayout(
    "metrics_summary", DETECTORS, ("Model",), tuple(SUMMARY_HEADINGS.values())
)
REPORT = ExportLayout(
    "classification_report", DETECTORS, number_columns=tuple(REPORT_HEADINGS.values())
)
MATRIX = ExportLayout("confusion_matrix", (BOOSTED, SIGNATURES))
IMPORTANCE = ExportLayout(
    "feature_importance", (BOOSTED,), ("Feature",), ("Importance",)
)
SCORES = ExportLayout(
    "anomaly_scores", (ANOMALY,), ("true_label", "predicted_label"), ("anomaly_score",)
)
LAYOUTS = (SUMMARY, REPORT, MATRIX, IMPORTANCE, SCORES)


def file_names(layouts: Sequence[ExportLayout]) -> list[str]:
    return [name for layout in layouts for name in layout.file_names]


def get_run_export_store(export_store: TableStore, run_id: int) -> TableStore:
    """Return the store for one run's exports, at the path :func:`read_export_folder` expects."""
    return export_store.child(f"run_id={run_id:d}")


def read_export_table(
    files: DataFrame, layouts: Sequence[ExportLayout] = LAYOUTS
) -> DataFrame:
    """Parse (``run_id``, ``file_name``, ``csv_text``) rows into lines with ``header`` and ``fields`` arrays.

    Files outside ``layouts`` are treated as empty, so their runs still appear in the result.
    """
    text = F.when(
        F.col("file_name").isin(file_names(layouts)), F.col("csv_text")
    ).otherwise("")
    return _parse_and_store_lines(
        split_into_lines(
            files.select("run_id", "file_name", text.alias("csv_text")), _split_fields
        )
    )


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parse lines from each ``run_id=<n>/<name>.csv`` file or part-file directory under ``export_dir``."""
    pattern = r"^run_id=(-?\d+)/([^/]+\.csv)(/[^/]+)?$"
    run_id = F.regexp_extract("name", pattern, 1).try_cast("bigint")
    file_name = F.regexp_extract("name", pattern, 2)
    text_folder = TextFolder(spark, export_dir)
    files = text_folder.files().select(
        "path", run_id.alias("run_id"), file_name.alias("file_name")
    )
    return _parse_and_store_lines(text_folder.lines(files.dropna(), _split_fields))


def field(column_name: str) -> Column:
    """Return a line's string value for ``column_name``, or null if the file lacks that column."""
    return F.expr(f"get(fields, int(array_position(header, '{column_name}')) - 1)")


def _split_fields(line: Column) -> Column:
    return F.split(line, ",")


def _parse_and_store_lines(lines: DataFrame) -> DataFrame:
    """Write the lines partitioned by layout, so files are parsed once and each table load scans only its partition."""
    layout_cases = [F.when(layout.matches(), layout.suffix) for layout in LAYOUTS]
    layout = F.coalesce(*layout_cases, F.lit("other")).alias("layout")
    tagged_lines = lines.select("run_id", "file_name", "header", "line", layout)
    stored_lines = TableStore.scratch(lines.sparkSession, "exports").write(
        "lines", tagged_lines, partition_by=["layout"]
    )
    return stored_lines.withColumn("fields", _split_fields(F.col("line")))
