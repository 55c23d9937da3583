"""Read text files as one row per line, with the file's parsed header attached to each row.

Capture files and metric exports must be validated against their own header, which Spark's CSV reader
does not expose. Both readers in this module return the following columns:

``header``
    the result of ``parse_header`` on the file's first non-empty line; null if there is none
``line_no``
    the 1-based line number within the file
``line``
    the text without its line ending; null for the header and for empty lines, and therefore always for line 1
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.runtime import materialize_lookup
from flowguard.sources.paths import absolute_path, list_input_files

PIECE_LINES = 2_000

HeaderParser = Callable[[Column], Column]

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_into_lines(
    files: DataFrame, parse_header: HeaderParser, drop_copies: bool = False
) -> DataFrame:
    """Explode the file contents in the ``csv_text`` column into lines, preserving the other columns.

    A single task has to read each row, so the lines are repartitioned in chunks to parallelize large files.
    With ``drop_copies``, files that match on all columns are deduplicated.
    """
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    all_lines = F.split(
        F.replace(F.coalesce("csv_text", F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    split_files = files.select(*metadata_cols, all_lines.alias("lines"))
    with_header = split_files.withColumn(
        "header_line", F.get(F.array_remove("lines", ""), 0)
    ).select("*", F.array_position("lines", F.col("header_line")).alias("header_no"))
    chunk_starts = F.explode(F.sequence(F.lit(1), F.size("lines"), F.lit(PIECE_LINES)))
    chunks = with_header.withColumn("start", chunk_starts).withColumn(
        "lines", F.slice("lines", F.col("start"), PIECE_LINES)
    )
    chunks = chunks.repartition(*metadata_cols, "start")
    if drop_copies:
        chunks = chunks.dropDuplicates([*metadata_cols, "start"])
    chunks = chunks.withColumn("header", parse_header(F.col("header_line")))
    lines = chunks.select("*", F.posexplode("lines").alias("position", "line"))
    return _select_data_lines(
        lines.withColumn("line_no", F.col("start").cast("long") + F.col("position")),
        metadata_cols,
    )


class TextFolder:
    """Recursively list the text files in a folder and read a selected subset."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._root = absolute_path(spark, folder)
        self._text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        self._statuses = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)

    def files(self) -> DataFrame:
        """Return each file's ``path`` and its ``name`` relative to the folder, without opening any file."""
        decoded_path = F.url_decode(
            F.replace(
                F.regexp_replace("path", "^[^/]*(//[^/]*)?", ""),
                F.lit("+"),
                F.lit("%2B"),
            )
        )
        name = F.ltrim(F.substr(decoded_path, F.lit(len(self._root) + 1)), F.lit("/"))
        return list_input_files(self._text).select(
            _normalize_path("path").alias("path"), name.alias("name")
        )

    def lines(self, files: DataFrame, parse_header: HeaderParser) -> DataFrame:
        """Read the files selected from :meth:`files`, preserving all of their columns except ``path``.

        Large files are read in blocks by multiple tasks. An initial scan materializes only the block sizes and
        file headers, which later scans use to assign line numbers across blocks.
        """
        scan = self._scan(files)
        blocks = materialize_lookup(
            _get_block_offsets(scan, parse_header).join(files, "path")
        )
        # Take each file's first row from the listing, because zero-byte files produce no rows in the scan.
        headers = blocks.filter("block = 0").select("path", "header", "header_no")
        first_lines = files.join(headers, "path", "left").withColumn(
            "line_no", F.lit(1)
        )
        numbered_lines = _add_line_numbers(
            scan.join(materialize_lookup(files.select("path")), "path", "left_semi"),
            blocks,
        )
        lines = numbered_lines.filter("line_no > 1").unionByName(
            first_lines, allowMissingColumns=True
        )
        return _select_data_lines(
            lines, [name for name in files.columns if name != "path"]
        )

    def _scan(self, files: DataFrame) -> DataFrame:
        """Scan the lines of a superset of ``files``, pruning by path range and minimum modification time."""
        path = _normalize_path("_metadata.file_path")
        mtime = F.unix_micros("_metadata.file_modification_time")
        selected = self._statuses.select(
            path.alias("path"), mtime.alias("written")
        ).join(files, "path", "left_semi")
        min_path, max_path, min_mtime = selected.agg(
            F.min("path"), F.max("path"), F.min("written")
        ).first()
        return self._text.filter(
            path.between(F.lit(min_path), F.lit(max_path)) & (mtime >= F.lit(min_mtime))
        ).select(
            path.alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_size").alias("size"),
            F.monotonically_increasing_id().alias("position"),
            "value",
        )


def _get_block_offsets(scan: DataFrame, parse_header: HeaderParser) -> DataFrame:
    """Return each block's position range, position-to-line-number offset (``shift``) and file header."""
    has_text = ~F.col("value").isin("", "\r")
    blocks = scan.groupBy("path", "block", "size").agg(
        F.min("position").alias("start"),
        F.max("position").alias("end"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.min(F.when(has_text, F.struct("position", "value"))).alias("text"),
    )
    by_file = Window.partitionBy("path")
    line_count = F.col("end") - F.col("start") + 1
    # The reader does not expose a BOM or a missing trailing newline, so infer both from the difference in byte counts.
    byte_diff = F.col("size") - F.sum("bytes").over(by_file)
    offset = F.sum(line_count).over(by_file.orderBy("block")) - F.col("end")
    unterminated_line_no = F.when(
        byte_diff.isin(-1, 2), F.sum(line_count).over(by_file)
    )
    blocks = blocks.withColumns(
        {
            "shift": offset,
            "has_mark": byte_diff.isin(2, 3),
            "unended_no": unterminated_line_no,
        }
    )
    first_nonempty = F.min(
        F.expr(
            "if(text IS NULL, NULL, struct(text.position + shift AS no, text.value))"
        )
    ).over(by_file)
    blocks = blocks.withColumn("first", first_nonempty).withColumn(
        "text_no", F.coalesce("first.no", "unended_no")
    )

    has_bom_only_header = F.col("has_mark") & ~F.col("text_no").eqNullSafe(1)
    header_text = F.when(
        F.col("text_no").isNotNull(),
        _strip_line_ending(F.coalesce("first.value", F.lit("\r")), "text_no"),
    )
    header = parse_header(
        F.when(has_bom_only_header, _BYTE_ORDER_MARK).otherwise(header_text)
    ).alias("header")
    header_no = (
        F.when(has_bom_only_header, 1).otherwise(F.col("text_no")).alias("header_no")
    )
    return blocks.select(
        "path", "block", "start", "end", "shift", "unended_no", header, header_no
    )


def _add_line_numbers(scan: DataFrame, blocks: DataFrame) -> DataFrame:
    """Map positions to line numbers. Positions depend on the input partitioning, so fail if it changes between scans."""
    position = F.col("position")
    error = F.raise_error(
        "The files or their blocks changed while they were read. Run the job again."
    )
    line_no = F.when(
        position.between(F.col("start"), F.col("end")), position + F.col("shift")
    ).otherwise(error)
    numbered_lines = scan.join(blocks, ["path", "block"], "left").withColumn(
        "line_no", line_no
    )
    return numbered_lines.withColumn(
        "line", _strip_line_ending(F.col("value"), "line_no")
    )


def _strip_line_ending(line: Column, line_no_col: str) -> Column:
    """Strip a trailing CR only if it is part of a CRLF line ending."""
    has_crlf = line.endswith("\r") & ~F.col(line_no_col).eqNullSafe(F.col("unended_no"))
    return F.when(has_crlf, F.left(line, F.length(line) - 1)).otherwise(line)


def _normalize_path(path_col: str) -> Column:
    """Normalize the slashes after the scheme of a URI with no host, which differ between listings and scans."""
    return F.replace(path_col, F.lit(":///"), F.lit(":/"))


def _select_data_lines(lines: DataFrame, metadata_cols: list[str]) -> DataFrame:
    is_data_line = (F.col("line_no") > F.col("header_no")) & (F.col("line") != "")
    return lines.select(
        *metadata_cols,
        "header",
        "line_no",
        F.when(is_data_line, F.col("line")).alias("line"),
    )
