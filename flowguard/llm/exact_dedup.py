"""Exact deduplication by Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are spilled to shared storage and hash-partitioned into buckets by content. Buckets that fit in a
task are deduplicated with an open-addressing hash table. The rest are repartitioned with a new hash.
Hashes are only used for routing: texts are compared byte for byte.

Rehashing cannot split duplicates of one text, so each level first merges duplicates within a task, and
oversized buckets are salted for this partial aggregation. A group of any size thus shrinks until its bucket fits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.llm.buffers import to_list_array, owners, run_offsets, run_sums, whole
from flowguard.llm.execution import (
    compute_bucket_count,
    group_by_bucket,
    stored,
    materialise_lookup,
    text_or_empty,
)
from flowguard.llm.survivors import doc_id_from_key, row_key, apply_dedup_decisions
from flowguard.runtime import run_with_metrics

BUCKET_BYTES = 32 << 20
_RECORD_OVERHEAD = 64
_MEMBER_BYTES = 24


def normalised_text() -> Column:
    """Collapse ASCII whitespace runs in ``text`` to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(text_or_empty(), r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " ")


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Documents are grouped by their full normalised text; null and empty texts form one group.
    Exactly one row per group is kept: the one with the smallest ``doc_id``, nulls last. Identical rows are all
    counted, but at most one is kept. Other columns are ignored, and empty input produces empty output.
    """
    id_cols = doc_id_from_key("key").alias("doc_id"), doc_id_from_key("first").alias(
        "keep_id"
    )
    return _compute_dedup_decisions(documents, bucket_bytes).select(
        *id_cols, "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return apply_dedup_decisions(
        documents,
        _compute_dedup_decisions(documents, bucket_bytes).filter("group_size > 1"),
    )


def find_representative_indices(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each value's group representative, using a hash table with linear probing.

    Probing is vectorised over all records. Equal values follow the same probe sequence, so they share a representative.
    """
    hash_table = np.full(1 << (2 * len(hashes)).bit_length(), -1)
    representatives = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    slots = hashes % len(hash_table)
    while len(pending):
        is_empty = hash_table[slots] < 0
        hash_table[slots[is_empty]] = pending[is_empty]
        candidates = hash_table[slots]
        is_match = hashes[candidates] == hashes[pending]
        needs_check = is_match & (candidates != pending)
        is_match[needs_check] = pc.equal(
            contents.take(candidates[needs_check]), contents.take(pending[needs_check])
        )
        representatives[pending[is_match]] = candidates[is_match]
        pending = pending[~is_match]
        slots = (slots[~is_match] + 1) % len(hash_table)
    return representatives


def _compute_dedup_decisions(documents: DataFrame, bucket_bytes: int) -> DataFrame:
    keyed_df = documents.select(
        row_key().alias("key"), normalised_text().alias("content")
    )
    records = keyed_df.selectExpr(
        "key", "key AS first", "1L AS copies", "content", "xxhash64(content) AS hash"
    )
    return _resolve(
        records.mapInArrow(_merge_batches, _merged_schema(records)),
        bucket_bytes,
        level=0,
    )


def _resolve(merged_df: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Spill one level's records and return ``first``, ``group_size``, ``kept`` and ``text_sha256`` for each member."""
    # Cap the size estimate at a quarter of a bucket, so that a few huge records always fit together and can be compared.
    record_bytes = (
        F.octet_length("content") + F.size("members") * _MEMBER_BYTES + _RECORD_OVERHEAD
    )
    capped_size = F.least(record_bytes, F.lit(bucket_bytes // 4))
    keyed_df = merged_df.withColumns(
        {"key": F.monotonically_increasing_id(), "size": capped_size}
    )
    spilled_df, metrics = run_with_metrics(keyed_df, stored, total=F.sum("size"))
    num_buckets = compute_bucket_count(
        merged_df.sparkSession, metrics["total"], bucket_bytes // 2
    )
    records = spilled_df.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(level), "hash"), F.lit(num_buckets))
    )

    num_salts = F.ceil(F.sum("size") / bucket_bytes).alias("salts")
    oversized_df, num_oversized = materialise_lookup(
        records.groupBy("bucket").agg(num_salts).filter("salts > 1")
    )
    within_limit_df = (
        records.join(oversized_df, "bucket", "left_anti") if num_oversized else records
    )
    hashed_df = within_limit_df.withColumn("text_sha256", F.sha2("content", 256))
    schema = hashed_df.selectExpr(
        "members", "first", "copies AS group_size", "true AS kept", "text_sha256"
    ).schema
    decisions_df = group_by_bucket(hashed_df, num_buckets).applyInArrow(
        _deduplicate_bucket, schema
    )
    if num_oversized:
        overflow_df = records.join(oversized_df, "bucket").withColumn(
            "hash", F.xxhash64(F.lit(level), "content")
        )
        salted_df = overflow_df.drop("members").withColumn(
            "salt", F.pmod(F.xxhash64("key"), "salts")
        )
        remerged_df = salted_df.groupBy("bucket", "salt").applyInArrow(
            _merge_duplicates, _merged_schema(salted_df)
        )
        resolved_df = _resolve(remerged_df, bucket_bytes, level + 1)
        decisions_df = decisions_df.unionByName(
            overflow_df.select("key", "members").join(resolved_df, "key").drop("key")
        )
    members_df = decisions_df.select(
        F.posexplode("members").alias("place", "key"), *schema.names[1:]
    )
    return members_df.withColumn("kept", F.expr("kept AND place = 0")).drop("place")


def _merged_schema(records: DataFrame) -> str:
    fields = records.select(
        F.array("key").alias("members"), "first", "copies", "content", "hash"
    ).dtypes
    return ", ".join(map(" ".join, fields))


def _group_by_content(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group records by content, ordered by ``first`` within a group, and the group offsets."""
    representatives = find_representative_indices(
        whole(records["content"]), records["hash"].to_numpy()
    )
    sort_keys = [
        field.to_numpy(zero_copy_only=False)
        for field in whole(records["first"]).flatten()
    ]
    order = np.lexsort([*reversed(sort_keys), representatives])
    return order, run_offsets(representatives[order])


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.table(batch)).to_batches()


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Merge records with equal content into one record, collecting their keys in ``members``."""
    order, offsets = _group_by_content(records)
    first_records = records.select(["first", "content", "hash"]).take(
        order[offsets[:-1]]
    )
    merged = first_records.add_column(
        0, "members", to_list_array(whole(records["key"]).take(order), offsets)
    )
    return merged.add_column(
        2, "copies", pa.array(run_sums(records["copies"].to_numpy()[order], offsets))
    )


def _deduplicate_bucket(records: pa.Table) -> pa.Table:
    order, offsets = _group_by_content(records)
    group_ids = owners(offsets)
    first_indices = order[offsets[group_ids]]
    return pa.table(
        {
            "members": records["members"].take(order),
            "first": records["first"].take(first_indices),
            "group_size": run_sums(records["copies"].to_numpy()[order], offsets)[
                group_ids
            ],
            "kept": order == first_indices,
            "text_sha256": records["text_sha256"].take(order),
        }
    )
