"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a join with the vocabulary.

A corpus has far fewer distinct words than total words, so encoding takes three steps:

1. Spark splits the texts into words. Each block of documents is dictionary-encoded as a list of its
   distinct words and, for every word occurrence, an index into that list.
2. The lists are shuffled by word, so that each distinct word of the corpus is encoded once.
   A word is shuffled once per block regardless of its frequency, which avoids hot keys.
3. The token ids are shuffled back to their blocks and joined by position.
"""

import json
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from flowguard.functions.parsing import quoted
from flowguard.llm.buffers import (
    group_indices_by_bucket,
    hash_spans,
    to_list_array,
    offsets_of,
    pack,
    chunk_slices,
    unpack,
    whole,
)
from flowguard.llm.execution import (
    compute_bucket_count,
    group_by_bucket,
    coalesce_batches,
    limit_arrow_batches,
    cache_per_worker,
    release_memory,
    get_shuffle_partitions,
    text_or_empty,
    total_text_bytes,
)
from flowguard.llm.tokenizer_files import (
    build_char_to_byte_map,
    read_tokenizer_definition,
)

BLOCK_WORDS = 3_000_000
MAX_VOCABULARY_SIZE = 2_000_000

BatchTransform = Callable[[dict[str, pa.Array]], dict]

# No token crosses the start of a whitespace run, so a word here is a whitespace run plus the text that follows it.
_WORD_BOUNDARY = r"(?=[ \n])(?<=\P{IsWhite_Space})"
_BUCKET_TEXT_BYTES = 8 << 20
# More buckets would make a block's requests too small to justify the per-row overhead.
_MAX_WORD_BUCKETS = 8_192
# LRU cache size. A bucket with more distinct words than this re-encodes rare words after they are evicted.
_MAX_TABLE_WORDS = 1_000_000
_BLOCK_ARROW_BYTES = 20 << 20
_BYTES_PER_WORD = 6
_MIN_BLOCK_WORDS = 20_000
_WORDS_PER_CHUNK = 200_000
_REQUEST_SCHEMA = "bucket bigint, home bigint, block bigint, words binary, documents binary, positions binary"
_RESPONSE_SCHEMA = "bucket bigint, block bigint, source int, ids binary"
_END_OF_WORD = 0xFF
# Each task numbers its blocks from a multiple of this prime, which distributes them evenly over any number of tasks.
_TASK_STRIDE = 1031


def encode(
    documents: DataFrame,
    tokenizer_file: str,
    keep_cols: Sequence[str] = ("doc_id",),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Tokenize the full ``text`` and return ``keep_cols`` plus the token ``ids``, without BOS or EOS tokens.

    Null and empty texts produce an empty array. Each input row produces one output row, even if it is a duplicate
    or its ``keep_cols`` are null. Other columns are ignored regardless of name; ``ids`` in ``keep_cols`` is replaced.
    """
    schema = (
        documents.select(*map(quoted, keep_cols))
        .withColumn("ids", F.lit(None).cast("array<int>"))
        .schema
    )
    return map_encoded(
        documents,
        tokenizer_file,
        keep_cols,
        dict,
        schema,
        total_text_bytes(documents),
        block_words,
    )


def map_encoded(
    documents: DataFrame,
    tokenizer_file: str,
    keep_cols: Sequence[str],
    transform: BatchTransform,
    schema: StructType,
    text_bytes: int,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Apply ``transform`` to batches of :func:`encode`'s columns, in the Python process that assembles the ids.

    ``text_bytes`` is the corpus size and only determines the number of buckets and blocks.
    """
    spark = documents.sparkSession
    definition = read_tokenizer_definition(tokenizer_file)
    limit_arrow_batches(spark)
    get_tokenizer = cache_per_worker(spark, Tokenizer.from_str, json.dumps(definition))
    id_type = np.min_scalar_type(max(_extract_vocabulary(definition).values()) + 1)
    num_buckets = compute_bucket_count(spark, text_bytes, _BUCKET_TEXT_BYTES)
    words_per_task = text_bytes // _BYTES_PER_WORD // get_shuffle_partitions(spark)
    block_words = min(block_words, max(words_per_task, _MIN_BLOCK_WORDS))

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_words(get_tokenizer(), id_type, batches)

    def join_responses(blocks: pa.Table, responses: pa.Table) -> pa.Table:
        return _join_by_position(
            id_type, transform, to_arrow_schema(schema), blocks, responses
        )

    input_df = documents.select(
        F.struct(*map(quoted, keep_cols)).alias("kept"), text_or_empty()
    )
    # Sort deterministically so that a task retried after executor loss produces the same blocks.
    sorted_df = input_df.sortWithinPartitions(F.xxhash64("kept", "text"))
    words_df = sorted_df.select("kept", F.split("text", _WORD_BOUNDARY).alias("words"))
    requests_df = words_df.mapInArrow(
        partial(_index_blocks, min(num_buckets, _MAX_WORD_BUCKETS), block_words),
        _REQUEST_SCHEMA,
    )
    responses_df = group_by_bucket(requests_df, num_buckets).applyInArrow(
        encode_bucket, _RESPONSE_SCHEMA
    )
    # Both uses of requests_df reuse the same shuffle.
    return (
        group_by_bucket(requests_df, num_buckets)
        .cogroup(group_by_bucket(responses_df, num_buckets))
        .applyInArrow(join_responses, schema)
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens. Requires a byte-level vocabulary.

    Null and empty arrays produce an empty string; null and unknown ids are skipped; invalid UTF-8 bytes
    become U+FFFD. All rows and other columns are preserved, and an existing ``text`` column is replaced.
    The vocabulary table is broadcast and joined within each task to avoid a shuffle.
    """
    limit_arrow_batches(encoded_df.sparkSession)
    pieces = cache_per_worker(
        encoded_df.sparkSession, pa.table, _build_vocabulary_table(tokenizer_file)
    )
    # Arrow functions do not support every column name, so alias the passthrough columns by position.
    names = encoded_df.drop("ids", "text").columns
    passthrough_cols = [
        F.col(quoted(name)).alias(str(position)) for position, name in enumerate(names)
    ]
    input_df = encoded_df.select(
        *passthrough_cols,
        F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids"),
    )
    schema = input_df.drop("ids").withColumn("text", F.lit("")).schema
    return input_df.mapInArrow(partial(_decode_batches, pieces), schema).toDF(
        *names, "text"
    )


def _index_blocks(
    num_buckets: int, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_numbers = count(TaskContext.get().partitionId() * _TASK_STRIDE)
    for rows in coalesce_batches(batches, _BLOCK_ARROW_BYTES):
        word_counts = pc.list_value_length(rows["words"]).to_numpy()
        yield from (
            _build_block_requests(rows[chunk], next(block_numbers), num_buckets)
            for chunk in chunk_slices(word_counts, block_words)
        )
        del rows
        release_memory()


def _build_block_requests(
    rows: pa.Table, block_number: int, num_buckets: int
) -> pa.RecordBatch:
    """Build one encoding request per bucket of distinct words, plus a row sending the block to its own bucket."""
    dict_encoded = pc.list_flatten(rows["words"]).dictionary_encode().combine_chunks()
    data, offsets = unpack(dict_encoded.dictionary)
    word_buckets = hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(
        num_buckets
    )
    order, target_buckets, bounds = group_indices_by_bucket(word_buckets)
    data, offsets = unpack(dict_encoded.dictionary.take(order))
    requests = pack(
        np.insert(data, offsets[1:], _END_OF_WORD), offsets[bounds] + bounds
    )

    documents = _compress(
        pa.table({"kept": rows["kept"], "words": pc.list_value_length(rows["words"])})
    )
    # Most positions are small, so they compress much better when split into byte planes.
    planes = np.concatenate(
        [word_buckets, dict_encoded.indices], dtype="<u4", casting="unsafe"
    ).view(np.uint8)
    positions = _compress(
        pa.table({str(plane): planes[plane::4] for plane in range(4)})
    )
    block_id = (
        xxhash.xxh3_64_intdigest(
            documents + positions + data.tobytes(), seed=block_number
        )
        >> 1
    )
    block_bucket = -1 - block_number % (1 << 31)
    null_padding = [None] * len(target_buckets)
    return pa.record_batch(
        {
            "bucket": np.append(target_buckets, block_bucket),
            "home": np.full(len(target_buckets) + 1, block_bucket),
            "block": np.full(len(target_buckets) + 1, block_id),
            "words": pa.concat_arrays([requests, pa.nulls(1, pa.binary())]),
            "documents": [*null_padding, documents],
            "positions": [*null_padding, positions],
        }
    )


def _encode_words(
    tokenizer: Tokenizer, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids for each request in a bucket, caching the encoding of each distinct word."""
    sentinel = np.iinfo(id_type).max

    @lru_cache(_MAX_TABLE_WORDS)
    def encode_word(word: bytes) -> bytes:
        return array(
            id_type.char,
            [*tokenizer.encode(word.decode(), add_special_tokens=False).ids, sentinel],
        ).tobytes()

    request_batches = filter(
        len,
        (
            batch.select(["home", "block", "bucket", "words"]).drop_null()
            for batch in batches
        ),
    )
    for requests in coalesce_batches(request_batches, _BUCKET_TEXT_BYTES // 2):
        data, request_offsets = unpack(requests["words"])
        word_offsets = np.append(0, np.flatnonzero(data == _END_OF_WORD) + 1)
        dict_encoded = pack(data, word_offsets).dictionary_encode()
        distinct_words = (
            unpack(dict_encoded.dictionary)[0]
            .tobytes()
            .split(bytes([_END_OF_WORD]))[:-1]
        )
        ids, offsets = unpack(
            pa.array(list(map(encode_word, distinct_words))).take(dict_encoded.indices)
        )
        responses = pack(ids, offsets[np.searchsorted(word_offsets, request_offsets)])
        yield pa.record_batch(
            [*map(whole, requests.columns[:3]), responses],
            ["bucket", "block", "source", "ids"],
        )


def _join_by_position(
    id_type: np.dtype,
    transform: BatchTransform,
    schema: pa.Schema,
    blocks: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    """Join any blocks in a bucket with their responses, in request order, and apply ``transform``."""
    release_memory()
    batches = []
    for block_id, documents, positions in zip(
        *blocks.select(["block", "documents", "positions"]).drop_null().columns
    ):
        ids, _ = unpack(
            responses.filter(pc.equal(responses["block"], block_id)).sort_by("source")[
                "ids"
            ],
            id_type,
        )
        batches.extend(
            pa.record_batch(transform(columns), schema)
            for columns in _assemble_token_ids(documents, positions, ids)
        )
    return pa.Table.from_batches(batches, schema)


def _assemble_token_ids(
    documents: pa.BinaryScalar, positions: pa.BinaryScalar, response_ids: np.ndarray
) -> Iterator[dict]:
    """Yield a block's output columns in chunks. In ``response_ids``, the dtype's maximum terminates each word."""
    ends = np.flatnonzero(response_ids == np.iinfo(response_ids.dtype).max)
    encoded_words = pack(
        np.delete(response_ids, ends).astype(np.int32),
        np.append(0, ends - np.arange(len(ends))),
    )
    word_buckets, positions = np.split(
        np.column_stack(_decompress(positions).columns).view("<u4").ravel(), [len(ends)]
    )
    lookup_table = encoded_words.take(
        np.argsort(group_indices_by_bucket(word_buckets)[0])
    )

    passthrough, word_counts = map(whole, _decompress(documents).columns)
    doc_offsets = offsets_of(word_counts.to_numpy())
    if doc_offsets[-1] != len(positions):
        raise RuntimeError(
            "A block lacks some of its words' ids, because its input changed between two attempts."
        )
    for chunk in chunk_slices(word_counts.to_numpy(), _WORDS_PER_CHUNK):
        bounds = doc_offsets[chunk.start : chunk.stop + 1]
        ids, offsets = unpack(
            lookup_table.take(positions[bounds[0] : bounds[-1]]), np.int32
        )
        yield dict(zip(passthrough.type.names, passthrough[chunk].flatten())) | {
            "ids": to_list_array(ids, offsets[bounds - bounds[0]])
        }


def _compress(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _decompress(compressed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(compressed.as_py()).read_all()


def _extract_vocabulary(definition: dict) -> dict[str, int]:
    vocabulary = definition["model"]["vocab"] | {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    if len(vocabulary) > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"A vocabulary is sent to every task, so it may have at most {MAX_VOCABULARY_SIZE:,} pieces."
        )
    return vocabulary


def _build_vocabulary_table(tokenizer_file: str) -> pa.Table:
    definition = read_tokenizer_definition(tokenizer_file)
    char_to_byte = build_char_to_byte_map()
    if (definition["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{tokenizer_file} is not supported: only byte-level vocabularies can be decoded."
        )
    vocabulary = _extract_vocabulary(definition)
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    return pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})


def _decode_batches(
    pieces: Callable[[], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_ids, token_bytes = map(whole, pieces().columns)
    for batch in batches:
        data, offsets = unpack(
            token_bytes.take(pc.index_in(batch["ids"].flatten(), vocab_ids))
        )
        byte_ranges = pairwise(
            offsets[offsets_of(batch["ids"].value_lengths().to_numpy())].tolist()
        )
        texts = pa.array(
            [str(data[start:stop], "utf-8", "replace") for start, stop in byte_ranges],
            pa.string(),
        )
        yield batch.append_column("text", texts).drop_columns("ids")
    release_memory()
