"""Raw capture files from network taps: a header and one unquoted CSV line of 81 fields per flow."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.flows import parse_capture_day
from flowguard.functions.parsing import column_name
from flowguard.runtime import checkpoint, join_null_safe, materialize_lookup
from flowguard.schema import CAPTURE_FIELDS
from flowguard.sources.store import TableStore
from flowguard.sources.text_files import TextFolder, split_into_lines

# Spark excludes directories that start with an underscore from file listings.
_MANIFEST = "_manifest/files"


def is_capture_header(line: Column) -> Column:
    """Check whether a header's normalized column names match the capture fields in order."""
    return F.array_join(F.transform(F.split(line, ","), column_name), ",") == ",".join(
        CAPTURE_FIELDS
    )


def land_deliveries(
    deliveries: DataFrame, store: TableStore, name: str = "landing"
) -> str:
    """Write (``source_file``, ``source_day``, ``csv_text``) rows as files in a new directory and return its path.

    Files are deduplicated by name. Not every name is a valid path, so the output is partitioned
    by a hash of the name, and a manifest records the original name and capture session.
    """
    files = _keep_one_version_per_file(deliveries).dropDuplicates(["source_file"])
    name_hash = F.sha2("source_file", 256)
    # The writer appends an LF, which would turn a trailing CR into a line ending. Double the CR to preserve it.
    text = F.expr(r"if(endswith(csv_text, '\r'), csv_text || '\r', csv_text)").alias(
        "text"
    )
    files.select(name_hash.alias("delivery"), text).write.partitionBy("delivery").text(
        store.path(name)
    )
    manifest = deliveries.groupBy("source_file").agg(
        F.min("source_day").alias("source_day")
    )
    store.child(name).write(_MANIFEST, manifest.withColumn("delivery", name_hash))
    return store.path(name)


def read_captures(spark: SparkSession, capture_dir: str, skip: DataFrame) -> DataFrame:
    """Read lines from the files under ``capture_dir``, excluding any ``source_file`` listed in ``skip``.

    ``source_file`` and ``source_day`` come from the manifest if present, otherwise from each file's path.
    """
    text_folder = TextFolder(spark, capture_dir)
    landing_store = TableStore(spark, capture_dir)
    if landing_store.has(_MANIFEST):
        name_hash = F.regexp_extract("name", "^delivery=([^/]*)/", 1)
        files = (
            text_folder.files()
            .withColumn("delivery", name_hash)
            .join(landing_store.read(_MANIFEST), "delivery")
        )
    else:
        files = text_folder.files().withColumns(
            {
                "source_file": F.col("name"),
                "source_day": parse_capture_day(F.col("name")),
            }
        )
    new_files = files.join(skip, "source_file", "left_anti").select(
        "path", "source_file", "source_day"
    )
    return text_folder.lines(checkpoint(new_files), is_capture_header)


def read_deliveries(deliveries: DataFrame, skip: DataFrame) -> DataFrame:
    """Read lines from files stored as rows, deduplicated by file name, in the format of :func:`read_captures`."""
    new_files = _keep_one_version_per_file(
        deliveries.join(skip, "source_file", "left_anti")
    )
    return split_into_lines(new_files, is_capture_header, drop_copies=True)


def _keep_one_version_per_file(deliveries: DataFrame) -> DataFrame:
    """Deterministically select one version per file name. Exact duplicates of that version are retained."""
    version = F.struct(
        F.col("source_day").isNull(), "source_day", F.xxhash64("csv_text")
    )
    files = deliveries.select(
        "source_file", "source_day", "csv_text", version.alias("version")
    )
    selected_versions = materialize_lookup(
        files.groupBy("source_file").agg(F.min("version").alias("version"))
    )
    return join_null_safe(
        files, selected_versions, ["source_file", "version"], "left_semi"
    ).drop("version")
