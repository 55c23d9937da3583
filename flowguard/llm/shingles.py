"""Build word shingles for a corpus and sort each document's shared shingles by ascending frequency.

Shingles are 64-bit hashes. Documents with identical shingles are deduplicated into one *set* up front. A shingle
unique to one set cannot contribute to any overlap, so it counts towards the set's size and is then dropped.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.llm.buffers import (
    GOLDEN_RATIO,
    group_indices_by_bucket,
    find_words,
    hash_spans,
    to_list_array,
    mix64,
    offsets_of,
    owners,
    pack,
    concat_ranges,
    run_offsets,
    run_sums,
    unpack,
)
from flowguard.llm.execution import (
    compute_bucket_count,
    group_by_bucket,
    coalesce_batches,
    cache_per_worker,
    stored,
    text_chunk_slices,
    sanitise_utf8,
    with_text_metrics,
)
from flowguard.llm.prefix_filter import min_overlap
from flowguard.llm.survivors import row_key
from flowguard.runtime import collect_bounded, run_concurrently, run_with_metrics

BUCKET_SHINGLES = 2_000_000
MOST_HOT_SHINGLES = 200_000
# Above this bucket count, a set has few shingles per bucket and its id no longer compresses. The buckets
# are then processed in two passes, which costs an extra scan but halves peak disk usage.
MOST_BUCKETS_IN_ONE_WAVE = 128

# A shingle is a hot key if it occurs in at least this many sets within one chunk of texts.
_HOT_IN_PORTION = 16
# Scales hot shingle frequencies above all others, because their counts omit the chunks where they are rare.
_HOT_SCALE = float(1 << 40)
_ANCHORS = 8
_PARCEL_TEXT_BYTES = 7 << 20
_SUMMARY = "set_id bigint, set_check bigint, size bigint, hot array<struct<shingle: bigint, sets: bigint>>"
_PARCELS = "bucket bigint, set_ids binary, shingles binary"
_CANDIDATES = "anchors array<long>, centrality double, set_id long, size long, shingles binary, frequencies binary"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles and their offsets. Shorter texts yield one, or none if blank."""
    data, offsets = unpack(pc.ascii_lower(texts))
    starts, lengths, word_offsets = find_words(
        (data != 32) & ((data < 9) | (data > 13)), offsets
    )
    padded = np.insert(
        hash_spans(data, starts, lengths), np.repeat(word_offsets[1:], width), 0
    )
    rolling_hashes = padded[: len(padded) - width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    counts = np.diff(word_offsets)
    counts = np.minimum(counts, np.maximum(counts - width + 1, 1))
    shingles = mix64(
        rolling_hashes[
            concat_ranges(word_offsets[:-1] + width * np.arange(len(counts)), counts)
        ]
    ).view(np.int64)
    offsets = offsets_of(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_offsets = run_offsets(shingles, owners(offsets))
    return shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)


def build_sets_and_candidates(
    documents: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key``, ``set_id`` and ``size``, and the sets sharing enough shingles to reach the threshold.

    Each candidate has its shared shingles sorted by set frequency, ``anchors`` that similar sets are likely
    to have in common, and ``centrality``, the estimated fraction of its shingles that those sets also contain.
    The texts are scanned twice and their shingles shuffled once.
    """
    spark = documents.sparkSession
    keyed_df = documents.select(row_key().alias("key"), "text")
    summary = with_text_metrics(
        keyed_df, "text", partial(_summarise, width), _SUMMARY
    ).drop("text")
    summary, metrics = run_with_metrics(summary, stored, shingles=F.sum("size"))
    hot_table, colliding_ids = run_concurrently(
        spark,
        partial(_find_hot_shingles, summary),
        partial(_find_colliding_ids, summary),
    )
    hot = cache_per_worker(spark, pa.table, hot_table)
    set_id = F.when(F.col("set_id").isin(colliding_ids), F.col("set_check")).otherwise(
        F.col("set_id")
    )
    sets = summary.select("key", set_id.alias("set_id"), "size")

    num_buckets = compute_bucket_count(spark, metrics["shingles"], BUCKET_SHINGLES)
    num_passes = 1 if num_buckets <= MOST_BUCKETS_IN_ONE_WAVE else 2

    def find_shared_shingles(pass_index: int) -> DataFrame:
        partition_fn = partial(
            _partition_shingles,
            width,
            range(pass_index, num_buckets, num_passes),
            hot,
            colliding_ids,
        )
        grouped = group_by_bucket(
            documents.select(sanitise_utf8()).mapInArrow(partition_fn, _PARCELS),
            num_buckets,
        )
        return grouped.applyInArrow(
            lambda packed: _count_shared_shingles(num_buckets, hot, packed),
            f"{_PARCELS}, frequencies binary",
        )

    shared_df = (
        find_shared_shingles(0)
        if num_passes == 1
        else stored(find_shared_shingles(0)).union(stored(find_shared_shingles(1)))
    )
    sizes_df = sets.select(
        F.pmod("set_id", F.lit(num_buckets)).alias("bucket"), "set_id", "size"
    ).distinct()
    cogrouped = group_by_bucket(shared_df, num_buckets).cogroup(
        group_by_bucket(sizes_df, num_buckets)
    )
    return sets, stored(
        cogrouped.applyInArrow(
            lambda left, right: _candidates(threshold, left, right), _CANDIDATES
        )
    )


def _find_hot_shingles(summary: DataFrame) -> pa.Table:
    """Find the shingles that would skew a bucket. Any that are missed are still counted, just with more skew."""
    counts_df = (
        summary.select(F.inline("hot"))
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
    )
    return (
        stored(counts_df.orderBy(F.desc("sets"), "shingle").limit(MOST_HOT_SHINGLES))
        .toArrow()
        .combine_chunks()
    )


def _find_colliding_ids(summary: DataFrame) -> list[int]:
    """Find 64-bit set id collisions, expected among billions of sets. Affected sets use their secondary hash instead."""
    collisions_df = (
        summary.groupBy("set_id")
        .agg((F.min("set_check") != F.max("set_check")).alias("clash"))
        .filter("clash")
    )
    return [row.set_id for row in collect_bounded(collisions_df, "clashing set hashes")]


def _set_hashes(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return mix64(run_sums(shingles, offsets)).view(np.int64), run_sums(
        mix64(shingles).view(np.int64), offsets
    )


def _deduplicate_sets(
    set_ids: np.ndarray, shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a two-row array of set ids and shingles, with duplicate sets removed."""
    first_indices = np.unique(set_ids, return_index=True)[1]
    sizes = np.diff(offsets)[first_indices]
    return np.array(
        [
            np.repeat(set_ids[first_indices], sizes),
            shingles[concat_ranges(offsets[first_indices], sizes)],
        ]
    )


def _summarise(width: int, texts: pa.Array) -> dict:
    shingles, offsets = build_shingle_sets(texts, width)
    set_ids, checksums = _set_hashes(shingles, offsets)
    sorted_shingles = np.sort(_deduplicate_sets(set_ids, shingles, offsets)[1])
    runs = run_offsets(sorted_shingles)
    hot = np.flatnonzero(np.diff(runs) >= _HOT_IN_PORTION)
    hot_counts = pa.StructArray.from_arrays(
        [sorted_shingles[runs[hot]], runs[hot + 1] - runs[hot]], ["shingle", "sets"]
    )
    hot_column = to_list_array(hot_counts, np.append(0, np.full(len(texts), len(hot))))
    return {
        "set_id": set_ids,
        "set_check": checksums,
        "size": np.diff(offsets),
        "hot": hot_column,
    }


def _partition_shingles(
    width: int,
    buckets: range,
    hot: Callable[[], pa.Table],
    colliding_ids: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Partition (set id, shingle) pairs by shingle, keeping only ``buckets``. Hot shingles are salted with the set id."""

    def build_pairs(texts: pa.Array) -> np.ndarray:
        shingles, offsets = build_shingle_sets(texts, width)
        set_ids, checksums = _set_hashes(shingles, offsets)
        return _deduplicate_sets(
            np.where(np.isin(set_ids, colliding_ids), checksums, set_ids),
            shingles,
            offsets,
        )

    for texts in coalesce_batches(
        (batch[chunk] for batch in batches for chunk in text_chunk_slices(batch[0])),
        _PARCEL_TEXT_BYTES,
    ):
        set_ids, shingles = np.hstack(list(map(build_pairs, texts[0].chunks)))
        is_hot = pc.is_in(shingles, hot()["shingle"]).to_numpy(zero_copy_only=False)
        packed = _pack_by_bucket(
            (shingles ^ set_ids * is_hot) % buckets.stop,
            set_ids=set_ids,
            shingles=shingles,
        )
        yield packed.filter(packed["bucket"].to_numpy() % buckets.step == buckets.start)


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    order, buckets, offsets = group_indices_by_bucket(bucket_ids)
    return pa.record_batch(
        {"bucket": buckets}
        | {name: pack(values[order], offsets) for name, values in columns.items()}
    )


def _count_shared_shingles(
    num_buckets: int, hot: Callable[[], pa.Table], packed: pa.Table
) -> pa.Table:
    """Count the sets containing each shingle in a bucket, and repartition the shared shingles by set id."""
    set_ids, shingles = (
        unpack(packed[name], np.int64)[0] for name in ("set_ids", "shingles")
    )
    sorted_shingles = np.sort(shingles)
    repeated = pa.array(
        np.append(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
            hot()["shingle"].to_numpy(),
        )
    )
    indices = np.flatnonzero(pc.is_in(shingles, repeated))
    indices = indices[np.lexsort((shingles[indices], set_ids[indices]))]
    indices = indices[run_offsets(set_ids[indices], shingles[indices])[:-1]]
    set_ids = set_ids[indices]
    shingles = shingles[indices]

    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    hot_counts = (
        hot()["sets"]
        .take(pc.index_in(shingles, hot()["shingle"]))
        .fill_null(0)
        .to_numpy()
    )
    frequencies = np.where(
        hot_counts, hot_counts * _HOT_SCALE, np.bincount(codes)[codes]
    ).astype(np.float32)
    is_shared = frequencies > 1
    columns = {
        "set_ids": set_ids[is_shared],
        "shingles": shingles[is_shared],
        "frequencies": frequencies[is_shared],
    }
    return pa.table(_pack_by_bucket(set_ids[is_shared] % num_buckets, **columns))


def _candidates(threshold: Fraction, packed: pa.Table, sets: pa.Table) -> pa.Table:
    """Select the sets whose prefix contains a shared shingle, and sort their shared shingles by frequency."""
    set_ids, shingles = (
        unpack(packed[name], np.int64)[0] for name in ("set_ids", "shingles")
    )
    frequencies = unpack(packed["frequencies"], np.float32)[0]
    sizes = sets["size"].to_numpy()
    set_indices = pc.index_in(set_ids, sets["set_id"]).to_numpy()
    shared_counts = np.bincount(set_indices, minlength=len(sizes))
    required_overlap = min_overlap(sizes, threshold)
    is_candidate = (shared_counts >= required_overlap) & (sizes > 0)
    indices = np.flatnonzero(is_candidate[set_indices])
    indices = indices[
        np.lexsort((shingles[indices], frequencies[indices], set_indices[indices]))
    ]
    shingles = shingles[indices]
    frequencies = frequencies[indices]
    offsets = offsets_of(shared_counts[is_candidate])

    # Anchors are the smallest hashes among shingles about as frequent as the last one in the prefix. A set shares
    # these with its near-duplicates: accidental matches are rarer, and boilerplate is more common.
    cutoff_freq = frequencies[offsets[1:] - required_overlap[is_candidate]][
        owners(offsets)
    ]
    eligible = np.flatnonzero(
        (frequencies >= cutoff_freq / 2) & (frequencies <= cutoff_freq * 2)
    )
    eligible_offsets = np.searchsorted(eligible, offsets)
    eligible = eligible[np.lexsort((shingles[eligible], owners(eligible_offsets)))]
    counts = np.diff(eligible_offsets).clip(max=_ANCHORS)
    return pa.table(
        {
            "anchors": to_list_array(
                shingles[eligible[concat_ranges(eligible_offsets[:-1], counts)]],
                offsets_of(counts),
            ),
            "centrality": run_sums(frequencies >= cutoff_freq / 2, offsets)
            / sizes[is_candidate],
            "set_id": sets["set_id"].filter(is_candidate),
            "size": sizes[is_candidate],
            "shingles": pack(shingles, offsets),
            "frequencies": pack(frequencies, offsets),
        }
    )
