"""Compute exact token counts with a tokenizer compiled into finite-state transducers, without materialising tokens."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from flowguard.llm import transducers
from flowguard.llm.buffers import offsets_of, pack, run_sums, unpack
from flowguard.llm.execution import cache_per_worker, with_text_metrics
from flowguard.llm.tokenizer_files import (
    build_char_to_byte_map,
    read_tokenizer_definition,
)

_UNCLASSIFIED = 255


def with_token_counts(
    documents: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full text. Requires no shuffle.

    No BOS or EOS token is added; a special token appearing in the text counts as one token.
    Null and empty texts have 0 tokens. All rows, including duplicates, and all other columns are preserved.
    An existing ``n_tokens`` column is replaced. A task's memory usage scales with its longest text.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    affix_keys = ("continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = not definition["normalizer"] and not any(
        map(definition["model"].get, affix_keys)
    )
    if definition["pre_tokenizer"]["type"] != "ByteLevel" or not is_plain_bpe:
        raise ValueError(
            f"{tokenizer_file} is not supported: only plain byte-level BPE can be compiled."
        )
    get_counter = cache_per_worker(
        documents.sparkSession, TokenCounter, json.dumps(definition)
    )
    return with_text_metrics(
        documents,
        text_col,
        lambda texts: {"n_tokens": get_counter().count(texts)},
        "n_tokens bigint",
    )


class TokenCounter:
    """Counts tokens by splitting a batch of texts into words and running the BPE merger on them."""

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        char_to_byte = build_char_to_byte_map()
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in definition["model"]["merges"]
        )
        self._merger = transducers.BpeMerger(
            tuple(bytes(map(char_to_byte.get, token)) for token in rule)
            for rule in rules
        )
        self._splitter = transducers.WordSplitter()
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special_pattern = "|".join(map(re.escape, special_tokens))
        self._class_of = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        for characters, char_class in transducers.CONTRACTION_CLASSES.items():
            self._class_of[list(map(ord, characters))] = char_class

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._special_pattern:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special_pattern)
        return (
            run_sums(
                self._count_ordinary(segments.flatten()) + 1,
                segments.offsets.to_numpy(),
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = unpack(texts)
        text_ends = offsets_of(pc.utf8_length(texts).to_numpy())[1:]
        classes = np.insert(self._classes(data), text_ends, transducers.END)
        is_word_start = np.zeros(len(data), bool)
        is_word_start[(data & 0xC0) != 0x80] = self._splitter.word_starts(classes)[
            classes != transducers.END
        ]
        starts = np.flatnonzero(is_word_start)
        # The merger resets to its start state after every word, so each distinct word only needs counting once.
        words = pack(data, np.append(starts, len(data))).dictionary_encode()
        counts = self._merger.count(*unpack(words.dictionary))
        return run_sums(
            counts[words.indices.to_numpy()], np.searchsorted(starts, offsets)
        )

    def _classes(self, data: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
        classes = self._class_of.take(code_points)
        if len(unclassified := np.flatnonzero(classes == _UNCLASSIFIED)):
            for code_point in np.unique(code_points[unclassified]).tolist():
                self._class_of[code_point] = _classify_character(chr(code_point))
            classes[unclassified] = self._class_of[code_points[unclassified]]
        return classes


def _classify_character(character: str) -> int:
    """Classify a character using the ``tokenizers`` pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for sample_char, char_class in (
        ("a", transducers.LETTER),
        ("1", transducers.DIGIT),
        ("!", transducers.SYMBOL),
    ):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + character)) == 1:
            return char_class
    return transducers.OTHER_WHITE
