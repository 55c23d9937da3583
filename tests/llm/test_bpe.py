import json
from collections import Counter

import pytest

from flowguard.llm import bpe
from flowguard.llm.tokenizer_files import read_tokenizer_definition
from flowguard.runtime import local_frame
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import column, get_physical_plan, rows


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_token_ids_match_reference_across_many_blocks(spark, request, kind):
    texts = make_edge_case_texts(5_000)
    encoded = bpe.encode(
        documents(spark, enumerate(texts)),
        request.getfixturevalue(f"{kind}_file"),
        block_words=300,
    )
    assert column(encoded, "ids", "doc_id") == reference_token_ids(
        request.getfixturevalue(f"{kind}_library"), texts
    )


def test_round_trip_preserves_edge_case_rows(spark, byte_file):
    input_rows = [
        *make_edge_case_rows(),
        *enumerate(make_edge_case_texts(300), start=100),
    ]
    df = with_conflicting_columns(documents(spark, input_rows))
    decoded = bpe.decode(
        bpe.encode(df, byte_file, ["doc_id", "ids", "row.text", "kept"]), byte_file
    )
    assert decoded.columns == ["doc_id", "row.text", "kept", "text"]
    assert Counter(rows(decoded)) == Counter(
        (doc_id, "extra", "extra", text or "") for doc_id, text in input_rows
    )


def test_duplicate_blocks_are_all_encoded(spark, byte_file, byte_library):
    encoded = bpe.encode(
        documents(spark, [(1, "one and the same")] * 6), byte_file, block_words=1
    )
    assert column(encoded, "ids", "doc_id") == reference_token_ids(
        byte_library, ["one and the same"] * 6
    )


def test_decode_matches_reference_for_truncated_characters_and_unknown_ids(
    spark, byte_file, byte_library
):
    # Synthetic token IDs: truncated multi-byte characters, a special token and an out-of-vocabulary ID.
    emoji_ids = reference_token_ids(byte_library, ["😀字"])[0]
    sequences = [emoji_ids[:1], emoji_ids[1:], emoji_ids[:-1] + [50256, 60_000, 15], []]
    df = local_frame(
        spark, enumerate([*sequences, None, [None, 15]]), "doc_id int, ids array<int>"
    )
    expected = [
        *byte_library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "0",
    ]
    assert column(bpe.decode(df, byte_file), "text", "doc_id") == expected


def test_empty_input_returns_no_rows(spark, byte_file):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), byte_file), byte_file).collect()
        == []
    )


def test_texts_are_split_once_and_decoding_adds_no_shuffle(spark, tiny, byte_file):
    decoded = bpe.decode(
        bpe.encode(spark.read.parquet(f"{tiny}/documents.parquet"), byte_file),
        byte_file,
    )
    decoded.collect()
    plan = get_physical_plan(decoded).partition("Initial Plan")[0]
    assert (plan.count("FileScan"), plan.count("- Exchange")) == (1, 2)


def test_rejects_tokenizer_whose_tokens_can_span_words(tmp_path, byte_file):
    definition = read_tokenizer_definition(byte_file)
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "spanning.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="white space"):
        read_tokenizer_definition(str(tmp_path / "spanning.json"))
