"""Extract sparse text features: a hashed bag of words and a few surface statistics."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowguard.llm.buffers import (
    find_words,
    hash_spans,
    mix64,
    owners,
    run_offsets,
    run_sums,
    unpack,
)

# Byte classes: each punctuation mark has its own, and two extra classes cover other ASCII and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            len(_CHAR_CLASSES) + (byte > 127),
        )
        for byte in range(256)
    ]
)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Word prefixes approximate stems in any language, so training on one word form generalises to the others.
_STEM_BYTES = (4, 6)

NUM_SURFACE_FEATURES = len(_CHAR_CLASSES) + 2 + 3
# Ratios are small. Scaling them up allows smaller weights, which incur a lower regularisation penalty.
_SURFACE_SCALE = 10.0


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )


def extract_text_features(texts: pa.Array, hash_bits: int) -> SparseRows:
    """Return one row per text: surface features, then ``2 ** hash_bits`` binary features for hashed words and stems.

    Word features are not normalised by text length, so a few abusive words still count in a long text.
    """
    data, offsets = unpack(pc.ascii_lower(texts))
    starts, lengths, word_offsets = find_words(
        np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool), offsets
    )
    hashes = hash_spans(data, starts, lengths)
    word_rows = owners(word_offsets)

    def to_flat_indices(rows: np.ndarray, feature_hashes: np.ndarray) -> np.ndarray:
        return rows << hash_bits | (feature_hashes >> np.uint64(64 - hash_bits)).view(
            np.int64
        )

    def get_stem_indices(stem_length: int) -> np.ndarray:
        eligible = np.flatnonzero(lengths >= stem_length)
        stem_hashes = mix64(
            hash_spans(data, starts[eligible], np.full(len(eligible), stem_length))
        )
        return to_flat_indices(word_rows[eligible], stem_hashes)

    word_indices = _distinct(to_flat_indices(word_rows, hashes))
    flat_indices = _distinct(
        np.concatenate([word_indices, *map(get_stem_indices, _STEM_BYTES)])
    )
    repetition = _repetition_features(
        hashes,
        word_offsets,
        np.bincount(word_indices >> hash_bits, minlength=len(texts)),
    )
    surface_features = np.hstack([np.sqrt(_byte_class_ratios(texts)), repetition])
    rows, columns = np.nonzero(surface_features)
    return SparseRows(
        np.concatenate([rows, flat_indices >> hash_bits], dtype=np.int32),
        np.concatenate(
            [columns, (flat_indices & ((1 << hash_bits) - 1)) + NUM_SURFACE_FEATURES],
            dtype=np.int32,
        ),
        np.concatenate(
            [
                surface_features[rows, columns] * _SURFACE_SCALE,
                np.ones(len(flat_indices)),
            ],
            dtype=np.float32,
        ),
        len(texts),
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[run_offsets(values)[:-1]]


def _repetition_features(
    hashes: np.ndarray, word_offsets: np.ndarray, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return each text's duplicate word ratio, consecutive duplicate ratio, and a flag for having no words."""
    word_counts = np.diff(word_offsets)
    repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    repeats_previous[word_offsets[:-1][word_counts > 0]] = False
    features = np.column_stack(
        [
            word_counts - distinct_counts,
            run_sums(repeats_previous, word_offsets),
            word_counts == 0,
        ]
    )
    return features / np.maximum(word_counts, 1)[:, None]


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])],
        float,
    )
    class_counts = byte_counts @ np.eye(len(_CHAR_CLASSES) + 2)[_BYTE_TO_CLASS]
    return class_counts / np.maximum(np.diff(offsets), 1)[:, None]
