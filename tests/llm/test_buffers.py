import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flowguard.llm import buffers


@given(st.lists(st.none() | st.binary(max_size=20)), st.integers(0, 3))
def test_unpack_and_pack_round_trip_including_slices(values, start):
    data, offsets = buffers.unpack(pa.array(values, pa.binary())[start:])
    assert buffers.pack(data, offsets).to_pylist() == [
        value or b"" for value in values[start:]
    ]


@given(st.lists(st.text("a\x00", max_size=30)))
def test_span_hashes_match_only_for_equal_spans(words):
    data, offsets = buffers.unpack(pa.array(words, pa.string()))
    hashes = buffers.hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_long_span_hash_depends_on_chunk_order():
    data, offsets = buffers.unpack(
        pa.array(["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8])
    )
    first_hash, second_hash = buffers.hash_spans(data, offsets[:-1], np.diff(offsets))
    assert first_hash != second_hash


@given(st.lists(st.integers(0, 50)))
def test_chunk_slices_cover_all_items_within_size_budget(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in buffers.chunk_slices(np.array(sizes, int), 20)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) < 20 for chunk in chunks)
