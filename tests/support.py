"""Helpers for building small test inputs and comparing results. All flows built here are synthetic."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pytest

from flowguard.runtime import local_frame
from flowguard.schema import CAPTURE_FIELDS, COLUMN_TYPES, MEASURES
from flowguard.sources.store import TableStore

STAGED_DEFAULTS = {
    **dict.fromkeys(CAPTURE_FIELDS, "1"),
    "source_port": "50000",
    "destination_port": "53",
    "protocol": "6",
    "flow_timestamp": "4/3/2024 9:15",
    "label": "BENIGN",
    "source_day": "Monday",
    "source_file": "monday.csv",
}
FLAT_DEFAULTS = {
    "source_port": 50000,
    "destination_port": 53,
    "protocol": "6",
    "flow_timestamp": datetime(2024, 3, 4, 9, 15),
    **dict.fromkeys(MEASURES, 1.0),
    "flow_duration": 1000.0,
    "label": "BENIGN",
    "binary_label": "BENIGN",
    "port_group": "Other",
    "source_day": "Monday",
}


def make_staged_df(spark, *overrides):
    """Build one staging row per dict of overrides to a valid row; ``record_id`` defaults to 1, 2, 3, etc."""
    return _make_df(spark, "record_id", STAGED_DEFAULTS, {}, overrides)


def make_flat_df(spark, *overrides):
    """Build one typed flow per dict of overrides to a benign flow; ``flow_id`` defaults to 1, 2, 3, etc."""
    return _make_df(spark, "flow_id", FLAT_DEFAULTS, COLUMN_TYPES, overrides)


def _make_df(spark, id_column, defaults, types, overrides):
    schema = ", ".join(
        [
            f"{id_column} bigint",
            *(f"{name} {types.get(name, 'string')}" for name in defaults),
        ]
    )
    records = [
        {id_column: row_id, **defaults, **override}
        for row_id, override in enumerate(overrides, start=1)
    ]
    return local_frame(spark, [list(record.values()) for record in records], schema)


def make_capture_line(**overrides):
    return ",".join({**STAGED_DEFAULTS, **overrides}[name] for name in CAPTURE_FIELDS)


@contextmanager
def stopping_at(table):
    """Simulate an interrupted job by failing the write to ``table``, and assert that the enclosed block raises."""
    original_write = TableStore.write

    def failing_write(store, name, *args, **options):
        if name.partition("/")[0] == table:
            raise RuntimeError("stopped on purpose")
        return original_write(store, name, *args, **options)

    with patch.object(TableStore, "write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def column(df, name, order_by):
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_rows = [
        sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    if isinstance(found, datetime) and isinstance(wanted, datetime):
        return found.replace(tzinfo=None) == wanted.replace(tzinfo=None)
    return found == wanted and type(found) is type(wanted)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.9e}")
    return (0, 0) if value is None else (1, value)


def read_csv_parts(export_dir, **options):
    """Read all non-empty part files of a CSV export into one pandas DataFrame."""
    part_files = [
        path for path in sorted(Path(export_dir).glob("*.csv")) if path.stat().st_size
    ]
    return pd.concat([pd.read_csv(path, **options) for path in part_files])


def brute_force_neighbours(ids, vectors, k, queries=None):
    """Return indices and distances of the ``k`` nearest other points for each query index (all by default)."""
    indices, distances = [], []
    for query in range(len(ids)) if queries is None else queries:
        query_distances = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        order = np.lexsort((ids, query_distances))
        nearest = order[order != query][:k]
        indices.append(nearest)
        distances.append(query_distances[nearest])
    return np.array(indices), np.array(distances)


def roc_auc(scores, is_attack):
    num_attacks = is_attack.sum()
    return (scores.rank()[is_attack].sum() - num_attacks * (num_attacks + 1) / 2) / (
        num_attacks * (len(scores) - num_attacks)
    )


def macro_f1(y_true, y_pred):
    true_positives = y_true[y_true == y_pred].value_counts()
    label_counts = pd.concat([y_true, y_pred]).value_counts()
    return (2 * true_positives / label_counts).fillna(0).mean()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
