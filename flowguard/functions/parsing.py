"""Strict parsers for string columns. Invalid values become null instead of failing the job.

Spark's built-in casts are lenient: they accept '12d', 'NaN', hexadecimal and tab-padded text as numbers.
Each parser therefore validates the characters first and leaves syntax and range checks to the cast.
"""

from collections.abc import Sequence

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_CHARACTERS = r"^[ 0-9.eE+-]++\z"
_DAY_FIRST = (
    r"^ *(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}:\d{1,2}(?::\d{1,2})?) *\z"
)
_NON_FINITE = r"(?i)^ *[+-]?(?:nan|infinity) *\z"


def parse_integer(name: str) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.expr(
        f"try_cast(CASE WHEN `{name}` RLIKE r'{_INTEGER}' THEN `{name}` END AS int)"
    )


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is a finite decimal number with an optional sign, decimal point and exponent."""
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    # Fast path: most values are a single digit, which is much cheaper to check.
    return F.coalesce(
        is_digit | (text.rlike(_DECIMAL_CHARACTERS) & is_finite), F.lit(False)
    )


def parse_decimal(text: Column) -> Column:
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_decimal_columns(
    df: DataFrame, input_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Parse ``input_cols`` into the array ``output_col``, at half the cost of :func:`parse_decimal` per column.

    Nearly all rows are valid, so each row's values are validated and cast together. Only rows that
    fail this fast path are parsed value by value.
    """
    raw_values = F.col("_texts")
    cast_values = F.col("_quick")
    has_valid_chars = F.concat_ws("", raw_values).rlike(_DECIMAL_CHARACTERS)
    all_finite = F.greatest(
        F.array_max(cast_values), -F.array_min(cast_values)
    ) < float("inf")
    return (
        df.withColumn("_texts", F.expr(f"array({', '.join(input_cols)})"))
        .withColumn(
            "_quick", F.when(has_valid_chars, raw_values.try_cast("array<double>"))
        )
        .withColumn(
            output_col,
            F.when(all_finite, cast_values).otherwise(
                F.transform(raw_values, parse_decimal)
            ),
        )
        .drop("_texts", "_quick")
    )


def parse_day_first_timestamp(name: str) -> Column:
    """Parse a timestamp formatted as day/month/year hour:minute with optional seconds."""
    year_first = f"regexp_replace(`{name}`, r'{_DAY_FIRST}', '$3-$2-$1 $4')"
    return F.expr(
        f"try_cast(CASE WHEN `{name}` RLIKE r'{_DAY_FIRST}' THEN {year_first} END AS timestamp_ntz)"
    )


def trim_to_null(name: str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return F.expr(f"nullif(trim(`{name}`), '')")


def is_non_finite_literal(name: str) -> Column:
    """Check for 'NaN' or 'Infinity', which network taps emit as the rates of zero-duration flows."""
    return F.col(name).rlike(_NON_FINITE)


def column_name(header: Column) -> Column:
    """Convert a CSV header to a snake_case column name: ' Flow Bytes/s' becomes 'flow_bytes_s'."""
    lowercased = F.translate(
        header, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.btrim(F.regexp_replace(lowercased, "[^a-z0-9]+", "_"), F.lit("_"))


def quoted(name: str) -> str:
    """Quote an external column name so it is safe to select even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return ``name``, adding a suffix (_2, _3, ...) on collision. Matching is case-insensitive, as in Spark."""
    lowercase_names = {existing.lower() for existing in existing_names}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in lowercase_names
    )
