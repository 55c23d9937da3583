"""Tests for the safeguards on collects, broadcasts and checkpoints."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flowguard import runtime
from flowguard.session import get_checkpoint_dir
from flowguard.sources.store import TableStore
from tests.support import get_physical_plan


def test_collect_bounded_raises_above_limit(spark):
    assert len(runtime.collect_bounded(spark.range(3), "classes", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 classes"):
        runtime.collect_bounded(spark.range(4), "classes", limit=3)


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_only_small_lookups_are_broadcast(spark, monkeypatch, size, join):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert join in get_physical_plan(
        session.range(100).join(runtime.materialize_lookup(session.range(size)), "id")
    )


@pytest.mark.parametrize("size", [0, 5])
def test_run_with_metrics_counts_each_row_once(spark, size):
    _, metrics = runtime.run_with_metrics(
        spark.range(size).distinct(), runtime.checkpoint, top=F.max("id")
    )
    assert metrics == {"rows": size, "top": size - 1 if size else None}


def test_scratch_store_uses_checkpoint_dir(spark):
    assert TableStore.scratch(spark, "test").root.startswith(get_checkpoint_dir(spark))


def test_store_overwrites_only_table_directories(spark, store):
    for num_rows in (3, 2):
        assert store.write("table", spark.range(num_rows)).count() == num_rows
    notes_path = Path(store.path("table/notes.txt"))
    notes_path.write_text("not a part file")
    for name in ("table", "table/notes.txt", "table/.."):
        with pytest.raises(FileExistsError):
            store.export_csv(name, spark.range(1))
    assert notes_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
