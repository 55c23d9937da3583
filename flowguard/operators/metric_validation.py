"""Validation of metric exports before loading, so that an invalid run cannot corrupt the dashboard."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.arrays import string_array
from flowguard.functions.parsing import is_decimal
from flowguard.runtime import broadcast_if_small, checkpoint, run_with_metrics
from flowguard.schema import ANOMALY, BINARY_LABEL_IDS, REPORT_SUMMARY_LINES
from flowguard.sources.metric_exports import (
    LAYOUTS,
    MATRIX,
    REPORT,
    SCORES,
    SUMMARY,
    ExportLayout,
    field,
    file_names,
)

OK = "ok"
# In order of precedence: a file's status is the first error that applies.
ERROR_STATUSES = (
    "missing",
    "bad_columns",
    "unknown_class",
    "bad_shape",
    "bad_number",
    "one_sided",
)

_FILE_KEYS = ["run_id", "file_name"]


@dataclass(frozen=True)
class ValidatedExports:
    """Export lines and their validation results.

    ``runs`` has one row per ``run_id``, with an ``accepted`` flag and a ``files`` map from file name to status.
    """

    lines: DataFrame
    classes: tuple[str, ...]
    layouts: tuple[ExportLayout, ...]
    runs: DataFrame
    run_count: int
    longest_file: int

    @classmethod
    def check(
        cls,
        lines: DataFrame,
        classes: Iterable[str] = (),
        layouts: Sequence[ExportLayout] = LAYOUTS,
        two_sided: bool = False,
    ) -> Self:
        """Validate every file in ``layouts`` in a single pass. ``classes`` lists the multiclass models' labels.

        With ``two_sided``, anomaly score files must contain both binary labels in the true and predicted columns.
        """
        classes = tuple(classes)
        expected_files = file_names(layouts)
        status_entry = F.when(
            F.col("file_name").isin(expected_files), F.struct("file_name", "status")
        )
        status_by_file = F.map_from_entries(F.collect_list(status_entry))
        statuses = F.transform(
            string_array(expected_files),
            lambda name: F.coalesce(status_by_file[name], F.lit("missing")),
        )
        runs = (
            _validate_files(lines, classes, layouts, two_sided)
            .groupBy("run_id")
            .agg(
                F.map_from_arrays(string_array(expected_files), statuses).alias(
                    "files"
                ),
                F.forall(statuses, lambda status: status == OK).alias("accepted"),
                F.max("lines").alias("lines"),
            )
        )
        runs, metrics = run_with_metrics(runs, checkpoint, longest=F.max("lines"))
        return cls(
            lines,
            classes,
            tuple(layouts),
            runs,
            metrics["rows"],
            metrics["longest"] or 0,
        )

    def statuses(self) -> DataFrame:
        """Return one status row per run and expected file."""
        return self.runs.select(
            "run_id", F.explode("files").alias("file_name", "status")
        )

    def faults(self) -> DataFrame:
        """Return each failed file's errors, with one row per missing column or unknown class, named in ``detail``."""
        failed_files = self.statuses().filter(F.col("status") != OK)
        is_header = F.col("line").isNull()
        class_names = F.when(is_header, _matrix_columns()).otherwise(
            F.array_compact(F.array(*_line_classes()))
        )
        details_by_status = F.create_map(
            F.lit("bad_columns"),
            F.when(is_header, _missing_columns(self.layouts)),
            F.lit("unknown_class"),
            F.array_except(class_names, _known_classes(self.classes)),
        )
        details = self._lines_of(failed_files).select(
            *_FILE_KEYS, F.explode(details_by_status).alias("status", "details")
        )
        details = details.select(
            *_FILE_KEYS, "status", F.explode("details").alias("detail")
        ).distinct()
        return failed_files.join(details, [*_FILE_KEYS, "status"], "left")

    def lines_of_accepted_runs(self) -> DataFrame:
        """Return the data lines of runs in which every file passed validation."""
        accepted_runs = broadcast_if_small(
            self.runs.filter("accepted").select("run_id"), self.run_count
        )
        return self.lines.filter(_is_data_line()).join(
            accepted_runs, "run_id", "left_semi"
        )

    def lines_of_ok_files(self) -> DataFrame:
        """Return the data lines of every valid file, even if its run was rejected."""
        return self._lines_of(self.statuses().filter(F.col("status") == OK)).filter(
            _is_data_line()
        )

    def _lines_of(self, files: DataFrame) -> DataFrame:
        files = broadcast_if_small(
            files.select(_FILE_KEYS), self.run_count * len(file_names(self.layouts))
        )
        return self.lines.join(files, _FILE_KEYS, "left_semi")


def _validate_files(
    lines: DataFrame,
    classes: Sequence[str],
    layouts: Sequence[ExportLayout],
    two_sided: bool,
) -> DataFrame:
    """Validate each line, then aggregate by class and by file, so that no file has to fit in a single task."""
    actual, predicted = _line_classes()
    line_errors = _line_error_conditions(classes, layouts)
    file_errors = _file_error_conditions(classes, two_sided)
    per_class = lines.groupBy(
        *_FILE_KEYS, actual.alias("actual"), predicted.alias("predicted")
    ).agg(
        F.count_if(_is_data_line()).alias("lines"),
        *(
            F.bool_or(condition).alias(status)
            for status, condition in line_errors.items()
        )
    )
    checks = [
        *((status, F.bool_or(status)) for status in line_errors),
        *file_errors.items(),
    ]
    errors = [
        F.when(condition, status)
        for status, condition in sorted(
            checks, key=lambda check: ERROR_STATUSES.index(check[0])
        )
    ]
    return per_class.groupBy(_FILE_KEYS).agg(
        F.coalesce(*errors, F.lit(OK)).alias("status"), F.sum("lines").alias("lines")
    )


def _line_error_conditions(
    classes: Sequence[str], layouts: Sequence[ExportLayout]
) -> dict[str, Column]:
    """Return row-level error conditions, keyed by status. Headers are validated on rows where ``line`` is null."""
    is_header = F.col("line").isNull()
    is_data = _is_data_line()
    columns = _matrix_columns()
    has_missing_columns = F.col("header").isNull() | (
        F.size(_missing_columns(layouts)) > 0
    )
    has_one_column_per_class = (F.size(columns) == len(classes)) & (
        columns == F.array_distinct(columns)
    )
    return {
        "bad_columns": (is_header & has_missing_columns)
        | (is_data & (F.size("fields") != F.size("header"))),
        "unknown_class": is_header
        & (F.size(F.array_except(columns, string_array(classes))) > 0),
        "bad_shape": is_header & MATRIX.matches() & ~has_one_column_per_class,
        "bad_number": is_data & ~_numbers_are_valid(layouts),
    }


def _file_error_conditions(
    classes: Sequence[str], two_sided: bool
) -> dict[str, Column]:
    """Return file-level error conditions that aggregate ``lines`` counts per ``actual`` and ``predicted`` class."""
    known_classes = _known_classes(classes)
    line_count = F.sum("lines")
    label_columns = (F.col("actual"), F.col("predicted"))
    has_one_line_per_class = (line_count == F.size(known_classes)) & (
        F.count("actual") == line_count
    )
    min_label_count = F.least(
        *(
            F.count_if(column == label)
            for column in label_columns
            for label in BINARY_LABEL_IDS
        )
    )
    return {
        "unknown_class": F.bool_or(
            ~F.array_contains(known_classes, label_columns[0])
            | ~F.array_contains(known_classes, label_columns[1])
        ),
        "bad_shape": ((REPORT.matches() | MATRIX.matches()) & ~has_one_line_per_class)
        | (SUMMARY.matches() & (line_count != 1)),
        "one_sided": F.lit(two_sided) & SCORES.matches() & (min_label_count == 0),
    }


def _is_data_line() -> Column:
    is_summary_line = REPORT.matches() & _first_field().isin(*REPORT_SUMMARY_LINES)
    return F.col("line").isNotNull() & ~is_summary_line


def _first_field() -> Column:
    return F.substring_index("line", ",", 1)


def _line_classes() -> tuple[Column, Column]:
    """Return a line's actual and predicted classes. Each is null if the layout does not include it."""
    starts_with_class = (REPORT.matches() | MATRIX.matches()) & _is_data_line()
    true_label, predicted_label = (
        F.when(SCORES.matches(), field(name)) for name in SCORES.text_columns
    )
    return (
        F.when(starts_with_class, _first_field()).otherwise(true_label),
        predicted_label,
    )


def _matrix_columns() -> Column:
    return F.when(MATRIX.matches(), F.slice("header", 2, F.size("header")))


def _known_classes(classes: Sequence[str]) -> Column:
    is_binary = F.col("file_name").startswith(ANOMALY.key)
    return F.when(is_binary, string_array(BINARY_LABEL_IDS)).otherwise(
        string_array(classes)
    )


def _missing_columns(layouts: Sequence[ExportLayout]) -> Column:
    required = [
        F.when(
            layout.matches(),
            string_array([*layout.text_columns, *layout.number_columns]),
        )
        for layout in layouts
    ]
    return F.array_except(F.coalesce(*required), F.coalesce("header", F.array()))


def _numbers_are_valid(layouts: Sequence[ExportLayout]) -> Column:
    def is_valid(layout: ExportLayout) -> Column:
        if layout == MATRIX:
            return F.col("line").rlike(r"^[^,]*+(?:,[0-9]++)*+\z")
        numeric_fields = F.array(*map(field, layout.number_columns))
        return F.forall(
            numeric_fields, lambda text: is_decimal(text) & ~text.contains(" ")
        )

    return F.coalesce(
        *(F.when(layout.matches(), is_valid(layout)) for layout in layouts)
    )
