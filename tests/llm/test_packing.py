from collections import Counter
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from flowguard.llm.packing import TournamentTree, assemble_sequences, pack_documents
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import rows


@given(st.lists(st.integers(1, 20), min_size=1))
def test_tournament_tree_matches_linear_first_fit(lengths):
    tree = TournamentTree(len(lengths), 20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            i for i, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packs_each_token_of_edge_case_rows_once_without_gaps(
    spark, word_file, word_library
):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    chunks = pack_documents(
        df, word_file, end_id=1, capacity=512, group_text_bytes=500_000
    ).collect()

    expected = Counter()
    for (doc_id, _), ids in zip(
        make_edge_case_rows(),
        reference_token_ids(word_library, [text for _, text in make_edge_case_rows()]),
    ):
        ids_with_eos = np.array([*ids, 1], "<u4")
        starts = range(0, len(ids_with_eos), 512)
        expected.update(
            (
                doc_id,
                start,
                len(ids_with_eos),
                ids_with_eos[start : start + 512].tobytes(),
            )
            for start in starts
        )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(chunk.ids))
            for chunk in chunks
        )
        == expected
    )
    for _, group in groupby(
        sorted((c.sequence_id, c.offset, c.length) for c in chunks),
        key=lambda chunk: chunk[0],
    ):
        _, offsets, lengths = zip(*group)
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= 512


def test_packing_is_efficient_and_independent_of_partitioning(spark, word_file):
    records = [
        (doc_id, make_text(5 + doc_id * 37 % 200, doc_id)) for doc_id in range(800)
    ]
    single_partition, multi_partition = (
        rows(pack_documents(documents(spark, records, n), word_file, 1, 256, 200_000))
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    num_tokens = sum(chunk[2] for chunk in single_partition)
    sequence_ids = {chunk[4] for chunk in single_partition}
    assert num_tokens / (256 * len(sequence_ids)) > 0.97


def test_duplicate_rows_do_not_skew_packing_groups(spark, word_file):
    chunks_df = pack_documents(
        documents(spark, [(7, make_text(20, 1))] * 900),
        word_file,
        1,
        group_text_bytes=12_000,
    )
    group_sizes = Counter(
        sequence_id >> 32 for (sequence_id,) in rows(chunks_df, "sequence_id")
    )
    assert group_sizes.total() == 900 and max(group_sizes.values()) < 200


def test_assemble_sequences_concatenates_chunks_and_pads(
    spark, word_file, word_library
):
    chunks_df = pack_documents(
        documents(spark, [(1, "a b c"), (2, "d")]), word_file, end_id=70_000, capacity=8
    )
    (sequence,) = assemble_sequences(chunks_df, pad_id=9, capacity=8).collect()
    a, b, c, d = reference_token_ids(word_library, ["a b c d"])[0]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        a,
        b,
        c,
        70_000,
        d,
        70_000,
        9,
        9,
    ]
    assert (sequence.n_tokens, sequence.offsets) == (6, [0, 4])


def test_empty_input_returns_no_chunks(spark, word_file):
    assert pack_documents(documents(spark, []), word_file, 1).collect() == []
