import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import models

from flowguard.llm.buffers import unpack
from flowguard.llm.token_counts import TokenCounter, with_token_counts
from flowguard.llm.tokenizer_files import read_tokenizer_definition
from flowguard.llm.transducers import BpeMerger
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows


@pytest.fixture(scope="module")
def counter(byte_file):
    return TokenCounter(json.dumps(read_tokenizer_definition(byte_file)))


def test_counts_match_reference_tokenizer_on_edge_case_texts(counter, byte_library):
    texts = [
        *make_edge_case_texts(20_000),
        "-" * 999 + "=" * 601,
        " " * 300 + "a",
        "ab" * 4_000,
    ]
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, reference_token_ids(byte_library, texts))
    )


def test_character_classes_match_reference_tokenizer_across_unicode_planes(
    counter, byte_library
):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x32400, 11)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        f"a{character}'s 1{character}1 {character}{character}the"
        for character in characters
    ]
    assert counter.count(pa.array(texts)).tolist() == list(
        map(len, reference_token_ids(byte_library, texts))
    )


@pytest.mark.parametrize("most_transitions", [10, 1_000_000])
def test_bpe_merger_handles_long_range_rules_despite_cache_eviction(most_transitions):
    # Synthetic merge rules: whether "ab" merges depends on how much of "cdef" follows it.
    rules = [
        ("e", "f"),
        ("d", "e"),
        ("c", "d"),
        ("b", "c"),
        ("a", "b"),
        ("a", "a"),
        ("aa", "aa"),
        ("ab", "cd"),
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"abcdef", *map("".join, rules)])
    }
    rng = random.Random(3)
    fragments = ["a", "aa", "abc", "abcd", "de", "ef", "f"]
    words = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    merger = BpeMerger(
        [(left.encode(), right.encode()) for left, right in rules], most_transitions
    )
    reference_bpe = models.BPE(vocabulary, rules)
    assert merger.count(*unpack(pa.array(words))).tolist() == [
        len(reference_bpe.tokenize(word)) for word in words
    ]


def test_counts_tokens_and_preserves_columns_on_edge_case_rows(
    spark, byte_file, byte_library
):
    doc_ids, texts = zip(*make_edge_case_rows())
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    counts_df = with_token_counts(df, byte_file)
    assert counts_df.columns == df.columns
    expected = [
        (doc_id, len(tokens), "extra")
        for doc_id, tokens in zip(doc_ids, reference_token_ids(byte_library, texts))
    ]
    assert Counter(rows(counts_df, "doc_id", "n_tokens", "__")) == Counter(expected)


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, byte_file):
    counts_df = with_token_counts(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text"), byte_file
    )
    assert counts_df.collect() == []
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_non_byte_level_tokenizer(spark, word_file):
    with pytest.raises(ValueError, match="plain byte-level"):
        with_token_counts(documents(spark, []), word_file)
