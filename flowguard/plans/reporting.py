"""Write and log the reports produced by batch jobs."""

import logging

from pyspark.sql import DataFrame

from flowguard.runtime import run_with_metrics
from flowguard.sources.store import TableStore

log = logging.getLogger(__name__)


def write_report(
    store: TableStore,
    name: str,
    title: str,
    report: DataFrame,
    level: int = logging.INFO,
) -> DataFrame:
    """Write the full report, log its path and every row, and return the stored table."""
    table, metrics = run_with_metrics(report, lambda df: store.write(name, df))
    log.info("%s: %d rows in %s", title, metrics["rows"], store.path(name))
    if metrics["rows"] and log.isEnabledFor(level):
        for row in table.toLocalIterator():
            log.log(
                level,
                "%s: %s",
                title,
                ", ".join(f"{key}={value!r}" for key, value in row.asDict().items()),
            )
    return table
