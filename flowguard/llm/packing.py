"""Pack tokenised documents into training sequences using first-fit decreasing within random groups."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowguard.functions.numeric import SEED, draw
from flowguard.llm import bpe
from flowguard.llm.buffers import mix64, offsets_of, pack, concat_ranges, run_offsets
from flowguard.llm.execution import group_by_bucket, text_or_empty, total_text_bytes

# A group fills about a thousand sequences of 2,048 tokens, so its one partially filled sequence wastes under 0.1%.
GROUP_TEXT_BYTES = 6 << 20

_SPLIT_PIECE_SCHEMA = "bucket bigint, draw bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PACKED_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    group_text_bytes: int = GROUP_TEXT_BYTES,
    seed: int = SEED,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and pack the tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``,
    ``sequence_id`` and ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers.
    Only documents longer than ``capacity`` are split, into full sequences and one remainder.

    A null or empty text produces only the end token. Duplicate rows and rows with a null id are each packed
    once, like any other row. ``seed`` determines the order of equal-length pieces. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    text_bytes = total_text_bytes(documents)
    num_groups = max(1, -(-text_bytes // group_text_bytes))
    text_df = documents.select(F.col("doc_id").cast("bigint"), text_or_empty())
    hashed_df = text_df.withColumn("draw", draw(seed, "packing", "doc_id", "text"))
    split_fn = partial(_split_documents, capacity, end_id, num_groups)
    schema = StructType.fromDDL(_SPLIT_PIECE_SCHEMA)
    pieces = bpe.map_encoded(
        hashed_df, tokenizer_file, ["doc_id", "draw"], split_fn, schema, text_bytes
    )
    return group_by_bucket(pieces, num_groups).applyInArrow(
        lambda group: _bin_pack_group(capacity, group), _PACKED_PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets``, and ``ids`` padded to capacity."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its children."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the first bin that fits it, in O(log n). Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node > 1 and remaining[node // 2] != (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
        return placement


def _split_documents(
    capacity: int, end_id: int, num_groups: int, encoded: dict[str, pa.Array]
) -> dict:
    """Split documents into pieces and hash each piece to a group, avoiding skew from long documents or duplicate rows."""
    doc_hashes = encoded["draw"].to_numpy()
    # Duplicate rows arrive consecutively. Salt the hash of every copy after the first.
    duplicate_indices = concat_ranges(0, np.diff(run_offsets(doc_hashes)))
    doc_hashes = mix64(
        doc_hashes + duplicate_indices * (1 + (TaskContext.get().partitionId() << 32))
    )

    doc_tokens = encoded["ids"].value_lengths().to_numpy().astype(np.int64) + 1
    ids = np.insert(
        encoded["ids"].flatten().to_numpy(), np.cumsum(doc_tokens - 1), end_id
    )
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_tokens[doc_indices] - piece_indices * capacity, capacity)
    piece_hashes = mix64(doc_hashes[doc_indices] + piece_indices.view(np.uint64))
    return {
        "bucket": (piece_hashes % np.uint64(num_groups)).view(np.int64),
        "draw": piece_hashes.view(np.int64),
        "doc_id": encoded["doc_id"].take(doc_indices),
        "start": piece_indices * capacity,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
        "ids": pack(
            ids.astype("<u2" if ids.max() < 1 << 16 else "<u4"), offsets_of(lengths)
        ),
    }


def _bin_pack_group(capacity: int, group: pa.Table) -> pa.Table:
    pieces = group.sort_by([("length", "descending"), ("draw", "ascending")])
    lengths = pieces["length"].to_pylist()
    tree = TournamentTree(len(lengths), capacity)
    bin_indices, offsets = np.array([tree.place(length) for length in lengths]).T
    uint32_ids = [
        np.frombuffer(ids, f"<u{len(ids) // length}").astype("<u4").tobytes()
        for ids, length in zip(pieces["ids"].to_pylist(), lengths)
    ]
    packed_columns = {
        "sequence_id": (pieces["bucket"][0].as_py() << 32) + bin_indices,
        "offset": offsets,
        "ids": uint32_ids,
    }
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "start", "length", "doc_tokens")}
        | packed_columns
    )
