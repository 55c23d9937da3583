"""Save and load fitted parameters as small, portable Parquet tables that preserve row order."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from flowguard.runtime import collect_bounded, local_frame
from flowguard.sources.store import TableStore

_MAX_ROWS = 20_000


class MissingArtifactError(FileNotFoundError):
    """Raised when a saved model or parameter table is missing or only partially written."""


def save_rows(
    store: TableStore, name: str, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    indexed_df = local_frame(
        store.spark,
        [(i, *row) for i, row in enumerate(rows)],
        f"position int, {schema}",
    )
    return store.write(name, indexed_df.coalesce(1)).drop("position")


def read_artifact(store: TableStore, name: str) -> DataFrame:
    if not store.has(name):
        raise MissingArtifactError(
            f"No saved '{name}' in {store.root}. Train the detectors first."
        )
    return store.read(name)


def load_rows(store: TableStore, name: str) -> list[tuple]:
    rows = collect_bounded(read_artifact(store, name), f"rows in '{name}'", _MAX_ROWS)
    return [tuple(row[1:]) for row in sorted(rows, key=lambda row: row.position)]
