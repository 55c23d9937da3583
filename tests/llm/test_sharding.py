import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowguard.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from flowguard.runtime import local_frame
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import get_physical_plan, rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(5)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(2_000)),
    ]
    df = local_frame(spark, zip(keys), "key bigint").withColumn(
        "shard", jump_hash(F.col("key"), shards)
    )
    assert dict(df.collect()) == {key: reference_jump_hash(key, shards) for key in keys}


def test_resharding_moves_proportional_share_of_keys_only_to_new_shard(spark):
    keys_df = spark.range(45_000)
    shard_sizes = [
        count for _, count in rows(keys_df.groupBy(shard_for_key("id", 8)).count())
    ]
    assert len(shard_sizes) == 8 and max(shard_sizes) / min(shard_sizes) < 1.1
    ((target_shard, num_moved),) = rows(
        find_reassigned_rows(keys_df, "id", 8, 9).groupBy("grown_shard").count()
    )
    assert target_shard == 8 and num_moved == pytest.approx(5_000, rel=0.05)


def test_slots_are_contiguous_and_deterministic_with_skewed_key(spark):
    records = [
        *make_edge_case_rows(),
        *((doc_id, "text") for doc_id in range(200)),
        *[(None, "same")] * 100,
    ]
    dfs = [
        with_conflicting_columns(documents(spark, records, num_partitions))
        for num_partitions in (1, 5)
    ]
    single_partition, multi_partition = (
        rows(assign_shards(df, "doc_id", 4), "shard", "slot", "doc_id", "text", "row")
        for df in dfs
    )
    assert single_partition == multi_partition
    assert Counter(row[2:] for row in single_partition) == Counter(
        (*row, "extra") for row in records
    )
    shard_sizes = Counter(row[0] for row in single_partition)
    assert [row[:2] for row in single_partition] == [
        (shard, slot) for shard in range(4) for slot in range(shard_sizes[shard])
    ]
    assert len({(row[2], row[0]) for row in single_partition}) == len(
        {doc_id for doc_id, _ in records}
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)])
    write_shards(df, "doc_id", 3, str(tmp_path / "shards"))
    part_files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        row.doc_id
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert written_ids == [
        row[2]
        for row in rows(assign_shards(df, "doc_id", 3), "shard", "slot", "doc_id")
    ]


def test_avoids_python_udfs_handles_empty_input_and_rejects_zero_shards(spark):
    plan = get_physical_plan(assign_shards(spark.range(10), "id", 8))
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    assert assign_shards(documents(spark, []), "doc_id", 8).collect() == []
    with pytest.raises(ValueError, match="positive"):
        shard_for_key("id", 0)
