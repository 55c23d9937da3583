"""Executor-side functions that process blocks of sets for the Jaccard similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flowguard.llm.buffers import (
    to_list_array,
    offsets_of,
    run_offsets,
    run_sums,
    unpack,
)
from flowguard.llm.prefix_filter import PrefixIndex

# Each posting summarises sets in a block that share a prefix shingle: whether they are in the block's largest
# group, their label (null if mixed), their minimum size, and the maximum candidate size that can match on it.
POSTINGS_SCHEMA = "array<struct<shingle: bigint, main: boolean, label: bigint, smallest: bigint, reach: bigint>>"


def join_within(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Self-join each block, adding ``labels`` and ``postings``.

    Sets connected to the hub are labelled with its id. Sets whose home is another block are then dropped.
    """
    for batch in batches:
        sets, postings = batch["sets"].flatten(), []
        set_ids = sets.field("set_id").to_numpy()
        in_home_block = sets.field("at_home").to_numpy(zero_copy_only=False)
        labels = np.empty_like(set_ids)
        for (span, shingles, index), hub_id in zip(
            _build_prefix_indexes(batch["sets"], threshold), batch["hub"].to_pylist()
        ):
            merged = index.merge_labels(set_ids[span], sides=set_ids[span])
            labels[span] = (
                merged
                if hub_id is None
                else np.where(merged == merged[set_ids[span] == hub_id], hub_id, merged)
            )
            postings.append(
                _build_postings(index, shingles, labels[span], in_home_block[span])
            )

        fields = {
            name: np.concatenate([block_postings[name] for block_postings in postings])
            for name in postings[0]
        }
        fields["label"] = pa.array(fields["label"], mask=fields.pop("mixed"))
        posting_offsets = offsets_of(
            [len(block_postings["shingle"]) for block_postings in postings]
        )
        offsets = offsets_of(
            run_sums(
                in_home_block, offsets_of(batch["sets"].value_lengths().to_numpy())
            )
        )
        yield pa.record_batch(
            {
                "block": batch["block"],
                "hub": batch["hub"],
                "sets": to_list_array(sets.filter(in_home_block), offsets),
                "labels": to_list_array(labels[in_home_block], offsets),
                "postings": to_list_array(
                    pa.record_batch(fields).to_struct_array(), posting_offsets
                ),
            }
        )


def join_across(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each pair of blocks and yield the new edges between their labels."""
    for sets, label_lists, left_counts in (batch.columns for batch in batches):
        labels = label_lists.flatten().to_numpy()
        new_labels = labels.copy()
        for (span, _, index), left_count in zip(
            _build_prefix_indexes(sets, threshold), left_counts.to_pylist()
        ):
            new_labels[span] = index.merge_labels(
                labels[span], sides=np.arange(len(index.sizes)) < left_count
            )
        yield pa.record_batch(
            {
                "left": labels[labels != new_labels],
                "right": new_labels[labels != new_labels],
            }
        )


def count_across(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each set in a pair of blocks, sum the copy counts of its matches. A block may be paired with itself."""
    for sets, copy_count_lists, left_counts in (batch.columns for batch in batches):
        set_ids = sets.flatten().field("set_id").to_numpy()
        copy_counts = copy_count_lists.flatten().to_numpy()
        match_counts = np.empty_like(copy_counts)
        for (span, _, index), left_count in zip(
            _build_prefix_indexes(sets, threshold), left_counts.to_pylist()
        ):
            is_left = np.arange(len(index.sizes)) < left_count
            match_counts[span] = index.sum_over_links(copy_counts[span], sides=is_left)
            if np.array_equal(set_ids[span][is_left], set_ids[span][~is_left]):
                match_counts[span] = (match_counts[span] - copy_counts[span]) * is_left
        yield pa.record_batch(
            {
                "set_id": set_ids[match_counts > 0],
                "count": match_counts[match_counts > 0],
            }
        )


def _build_prefix_indexes(
    groups: pa.ListArray, threshold: Fraction
) -> Iterator[tuple[slice, np.ndarray, PrefixIndex]]:
    """For each list of sets, yield its slice of the flattened batch, its shingles and its prefix index."""
    sets = groups.flatten()
    sizes = sets.field("size").to_numpy()
    frequencies = unpack(sets.field("frequencies"), np.float32)[0]
    shingles, offsets = unpack(sets.field("shingles"), np.int64)
    for start, stop in pairwise(offsets_of(groups.value_lengths().to_numpy()).tolist()):
        span = slice(offsets[start], offsets[stop])
        local_offsets = offsets[start : stop + 1] - offsets[start]
        index = PrefixIndex(
            sizes[start:stop],
            shingles[span],
            frequencies[span],
            local_offsets,
            threshold,
        )
        yield slice(start, stop), shingles[span], index


def _build_postings(
    index: PrefixIndex,
    shingles: np.ndarray,
    labels: np.ndarray,
    in_home_block: np.ndarray,
) -> dict:
    """Aggregate a block's prefixes by shingle, separately for sets with its most common label and for the rest."""
    unique_labels, counts = np.unique(labels, return_counts=True)
    is_main = labels == unique_labels[counts.argmax()]
    entries = np.flatnonzero(index.probing & in_home_block[index.owners])
    entries = entries[np.lexsort((is_main[index.owners[entries]], shingles[entries]))]
    set_indices = index.owners[entries]
    starts = run_offsets(shingles[entries], is_main[set_indices])[:-1]
    return {
        "shingle": shingles[entries[starts]],
        "main": is_main[set_indices[starts]],
        "label": labels[set_indices[starts]],
        "mixed": np.minimum.reduceat(labels[set_indices], starts)
        != np.maximum.reduceat(labels[set_indices], starts),
        "smallest": np.minimum.reduceat(index.sizes[set_indices], starts),
        "reach": np.maximum.reduceat(index.largest_partners()[entries], starts),
    }
