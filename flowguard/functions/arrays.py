"""Helpers for building array expressions from columns or literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(column_names: Iterable[str]) -> Column:
    """Combine the named numeric columns into an ``array<double>``, preserving nulls."""
    return F.expr(
        "array({})".format(", ".join(f"double(`{name}`)" for name in column_names))
    )


def string_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal from arbitrary strings. ``values`` may be empty."""
    return F.lit(list(values)).cast("array<string>")
