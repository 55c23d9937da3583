"""Test that streaming jobs match batch results across multiple micro-batches and restarts after failure."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from flowguard.plans.ingest import LOAD_LOG, read_committed
from flowguard.queries import streams, streams_sql
from flowguard.queries.cleaning_sql import DEDUPLICATE_FLOWS, LOAD_CAPTURE_FILES
from flowguard.sources.tables import read_table, stream_table
from flowguard.streaming import detection, ingest
from tests.support import assert_same_rows, rows, run_sql, make_staged_df, stopping_at


@pytest.fixture
def replay(spark, small, tmp_path):
    """Stream a table to a job as three files of shuffled rows, injecting a failure while processing the second."""

    def replay_table(table_name, start_job, failing_table):
        source_table = pq.read_table(Path(small, f"{table_name}.parquet"))
        batch_indices = np.array_split(
            np.random.default_rng(5).permutation(len(source_table)), 3
        )
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def run_batch(batch_id):
            pq.write_table(
                source_table.take(batch_indices[batch_id]),
                input_dir / f"{batch_id}.parquet",
            )
            start_job(stream_table(spark, str(tmp_path), table_name)).awaitTermination()

        run_batch(0)
        with stopping_at(failing_table):
            run_batch(1)
        run_batch(2)

    return replay_table


def test_capture_files_are_staged_exactly_once(store, small, replay):
    replay(
        "capture_files",
        lambda files_df: ingest.start_capture_load(files_df, store),
        LOAD_LOG,
    )
    assert_same_rows(
        read_committed(store, LOAD_LOG).toArrow(),
        run_sql(small, streams_sql.STREAM_CAPTURE_FILES),
    )
    record_ids = rows(read_committed(store), "record_id")
    assert (
        len(record_ids)
        == len(set(record_ids))
        == run_sql(small, LOAD_CAPTURE_FILES).num_rows
    )


def test_deduplication_handles_empty_batches_and_new_or_null_dates(
    spark, store, tmp_path
):
    null_date = {"flow_timestamp": None}
    next_day = {"flow_timestamp": "5/3/2024 9:15"}
    for batch in ([], [{}], [], [null_date, next_day], [null_date, {}]):
        make_staged_df(spark, *batch).write.parquet(
            str(tmp_path / "staged.parquet"), mode="append"
        )
        ingest.start_deduplication(
            stream_table(spark, str(tmp_path), "staged"), store
        ).awaitTermination()
    assert ingest.read_unique_flows(store).count() == 3


def test_single_batch_deduplication_keeps_first_record_per_flow(spark, small):
    columns = ["record_id", "protocol", "source_day", "label"]
    flows_df = streams.stream_deduplicate_flows(spark, small)
    assert_same_rows(
        flows_df.select(columns).toArrow(),
        run_sql(small, DEDUPLICATE_FLOWS).select(columns),
    )


def test_late_alerts_are_counted_once_in_event_time_hour(store, small, replay):
    replay(
        "upload_flows",
        lambda flows_df: detection.start_alert_counts(flows_df, store),
        detection.ALERT_COUNTS,
    )
    assert_same_rows(
        store.read(detection.ALERT_COUNTS).toArrow(),
        run_sql(small, streams_sql.STREAM_SIGNATURE_ALERT_COUNTS),
    )
