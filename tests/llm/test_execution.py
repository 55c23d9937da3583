import pytest

from flowguard.llm.execution import ARROW_BATCH_BYTES, limit_arrow_batches, stored
from flowguard.session import get_checkpoint_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    ("chosen", "expected"), [("1m", "1m"), (None, str(ARROW_BATCH_BYTES))]
)
def test_arrow_batch_limit_is_lowered_only_when_unset(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES, chosen)
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES) == expected


def test_stored_writes_to_checkpoint_dir_and_preserves_config(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    original_value = spark.conf.get(cleanup_key)
    df = stored(spark.range(100).distinct())
    assert df.count() == 100 and all(checkpoint_dir in path for path in df.inputFiles())
    assert spark.conf.get(cleanup_key) == original_value
