"""Read CSV files uploaded for scoring. Each file is parsed using its own header."""

import csv
import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.parsing import parse_day_first_timestamp, unique_name
from flowguard.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    run_with_metrics,
    ensure_min_partitions,
)
from flowguard.schema import CAPTURE_FIELDS, COLUMN_TYPES, FEATURES, PORTS
from flowguard.sources.csv_files import READ_OPTIONS

log = logging.getLogger(__name__)

MAX_DISTINCT_HEADERS = 1_000
TASK_BYTES = 32 << 20

_KNOWN_COLUMNS = (*CAPTURE_FIELDS, "port_group", "hour_of_day", "upload_id")


def read_uploads(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read flows from a file, folder or list of files, merging their schemas.

    Columns missing from a file are null, except that features default to 0 as the models expect,
    the hour is derived from the timestamp, and ``upload_id`` defaults to the file name.
    For duplicate column names, the first occurrence keeps the name and later ones are numbered.
    """
    aggregations = {"size": F.sum("size"), "has_breaks": F.bool_or("has_breaks")}
    files, metrics = run_with_metrics(
        _describe_files(spark, path), checkpoint, **aggregations
    )
    distinct_headers = collect_bounded(
        files.select("header").distinct(), "different headers", MAX_DISTINCT_HEADERS
    )
    headers = sorted(header for (header,) in distinct_headers)
    layouts = [
        _normalize_column_names(next(csv.reader([header], strict=True)))
        for header in headers
    ]
    for names in layouts:
        if missing := [feature for feature in FEATURES if feature not in names]:
            log.info(
                "An upload with %d columns lacks these features, which count as 0: %s",
                len(names),
                missing,
            )

    schema = ", ".join(
        f"field_{position} string"
        for position in range(max(map(len, layouts), default=1))
    )
    raw_df = spark.read.options(**READ_OPTIONS).csv(
        path, schema, multiLine=bool(metrics["has_breaks"])
    )
    records = raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.array(*raw_df.columns).alias("fields"),
    )
    if metrics["has_breaks"]:
        # Multiline CSV files are not splittable, so repartition after parsing to parallelize casting and scoring.
        records = records.repartition(
            max(spark.sparkContext.defaultParallelism, metrics["size"] // TASK_BYTES)
        )
    layout_index = (
        (F.array_position(F.lit(headers).cast("array<string>"), F.col("header")) - 1)
        .cast("int")
        .alias("layout")
    )
    partitioned = records if metrics["has_breaks"] else ensure_min_partitions(records)
    return _align_columns(
        partitioned.join(
            broadcast_if_small(
                files.select("path", "name", layout_index), metrics["rows"]
            ),
            "path",
        ),
        layouts,
    )


def stream_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream flows from CSV files that share the same header. The folder must already contain at least one file."""
    schema = spark.read.options(**READ_OPTIONS).csv(folder).schema
    raw_df = spark.readStream.options(**READ_OPTIONS).csv(
        folder, schema, enforceSchema=False
    )
    raw_names = spark.read.options(**READ_OPTIONS).csv(folder, header=False).first()
    return _cast_columns(
        raw_df.toDF(
            *_normalize_column_names([raw_name or "" for raw_name in raw_names])
        )
    )


def _describe_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return each non-blank file's name, size and header line, and whether it has newlines in quoted fields."""
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    metadata_cols = (
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))"),
        "_metadata.file_path",
        "_metadata.file_size",
    )
    lines = (
        spark.read.text(path)
        .select(*metadata_cols, sort_key, "value")
        .toDF("name", "path", "size", "place", "line")
    )
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    return (
        lines.filter(F.trim("line") != "")
        .groupBy("path", "name", "size")
        .agg(
            F.min_by("line", "place").alias("header"),
            F.bool_or(quote_count % 2 == 1).alias("has_breaks"),
        )
    )


def _align_columns(df: DataFrame, layouts: Sequence[list[str]]) -> DataFrame:
    """Extract named columns from each row's ``fields`` array, using the positions in its file's ``layout``."""
    names: dict[str, str] = {}
    for name in (*(name for layout in layouts for name in layout), "upload_id"):
        names.setdefault(name.lower(), name)
    index_maps = [
        {name.lower(): index for index, name in enumerate(layout)} for layout in layouts
    ]

    def build_index_sql(key: str) -> str:
        return f"get(array({', '.join(str(index_map.get(key, -1)) for index_map in index_maps) or -1}), layout)"

    def extract_field(key: str) -> Column:
        default = "'0'" if key in FEATURES else "name" if key == "upload_id" else "NULL"
        return F.expr(
            f"if({build_index_sql(key)} < 0, {default}, get(fields, {build_index_sql(key)}))"
        )

    missing_hour_col = unique_name("lacks_hour", names)
    columns = [extract_field(key).alias(name) for key, name in names.items()]
    flows = _cast_columns(
        df.select(
            *columns,
            F.expr(f"{build_index_sql('hour_of_day')} < 0").alias(missing_hour_col),
        )
    )
    if {"hour_of_day", "flow_timestamp"} <= names.keys():
        flows = flows.withColumn(
            "hour_of_day",
            F.expr(
                f"if({missing_hour_col}, string(hour(flow_timestamp)), hour_of_day)"
            ),
        )
    return flows.drop(missing_hour_col)


def _normalize_column_names(raw_names: Sequence[str]) -> list[str]:
    """Map known flow columns to their canonical names. Other names are unchanged unless empty or duplicated."""
    names: list[str] = []
    for raw_name in raw_names:
        name = re.sub("[^a-z0-9]+", "_", raw_name.lower()).strip("_")
        name = "flow_timestamp" if name == "timestamp" else name
        names.append(
            unique_name(
                name if name in _KNOWN_COLUMNS else raw_name or "unnamed", names
            )
        )
    return names


def _cast_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: _parse_upload_column(name)
            for name in df.columns
            if name in COLUMN_TYPES
        }
    )


def _parse_upload_column(name: str) -> Column:
    """Parse a column more leniently than staging does, since uploads come from many different tools.

    Ports such as '80.0' and year-first timestamps are accepted. NaN and infinities are kept for the rules to interpret.
    """
    if name == "flow_timestamp":
        return F.coalesce(
            parse_day_first_timestamp(name), F.col(name).try_cast(COLUMN_TYPES[name])
        )
    number = F.col(name).try_cast("double")
    return (
        F.when(number == F.rint(number), number.try_cast("int"))
        if name in PORTS
        else number
    )
