"""Language identification by cross-parsing entropy.

Each language is represented by a reference text. A document is parsed into its longest matching phrases in each
reference. Each phrase costs the logarithm of the reference's length, which makes references of different sizes
comparable. The language with the lowest total cost is predicted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.numeric import SEED, draw, uniform
from flowguard.llm.buffers import offsets_of, unpack
from flowguard.llm.execution import cache_per_worker, with_text_metrics
from flowguard.llm.suffix_automaton import PADDING, CrossParser
from flowguard.operators.ranking import top_n_per_group
from flowguard.runtime import collect_bounded, local_frame

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_PASSAGE_CHARS = 128
# Parsing restarts after this many bytes, so that it can be vectorised across the segments of a long text.
# This adds at most one phrase per segment for every language.
_SEGMENT_BYTES = 256
# Cap a segment's cost at the best language's cost plus this many bits and half a bit per byte.
# Otherwise a quotation in characters missing from the main language would outweigh the rest of the text.
_MAX_EXCESS_BITS = 40
# Softmax temperature: a lead of this many bits makes one language e times as likely as another.
# The value is conservative because phrases are not independent.
_BITS_PER_NAT = 12.0
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model that holds a normalised reference text for each language."""

    references: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        chars_per_language: int = 100_000,
        total_chars: int = 600_000,
        seed: int = SEED,
    ) -> Self:
        """Fit a model on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

        Each reference is a random sample of distinct passages from that language's documents. It is limited to
        ``chars_per_language`` characters, or fewer if all languages together would exceed ``total_chars``.
        Each Python worker needs about 250 bytes per sampled character.
        """
        valid_df = train_df.select("lang", "text").filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
        language_counts = collect_bounded(counts_df, "languages", MAX_LANGUAGES)
        if not language_counts:
            return cls({})
        quota = max(
            min(chars_per_language, total_chars // len(language_counts))
            // _PASSAGE_CHARS,
            1,
        )
        rates = [
            (language, quota / num_texts) for language, num_texts in language_counts
        ]
        joined = valid_df.join(
            F.broadcast(
                local_frame(train_df.sparkSession, rates, "lang string, rate double")
            ),
            "lang",
        )
        chunks = F.regexp_extract_all(
            "text",
            F.lit(rf"(?s).{{1,{_PASSAGE_CHARS}}}(?!\p{{L}})|.{{{_PASSAGE_CHARS}}}"),
            0,
        )
        passages = joined.filter(
            uniform(seed, "language", "text") < F.col("rate")
        ).select("lang", F.explode(chunks))
        distinct_df = (
            passages.toDF("lang", "passage")
            .filter(F.col("passage").rlike(r"\p{L}"))
            .distinct()
        )
        sample_df = top_n_per_group(
            distinct_df,
            "rank",
            ["lang"],
            [draw(seed, "passage", "passage"), "passage"],
            quota,
        )
        refs = sample_df.groupBy("lang").agg(
            F.array_join(F.array_sort(F.collect_list("passage")), " ")
        )
        return cls(
            {
                language: _normalise(pa.array([text]))[0].tobytes()
                for language, text in sorted(refs.collect())
            }
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, computed only from the full ``text``. Does not shuffle.

        ``score`` ranges from 0 to 1. It is the predicted language's probability among the model's languages, times
        the fraction of the text's bytes that occur in its reference. The result is ``und`` with score 0 if the text
        is null or has no letters, or if the model has no languages. Ties are broken alphabetically. All rows,
        including duplicates, and other columns are preserved; existing ``lang_pred`` and ``score`` are replaced.
        """
        get_scorer = cache_per_worker(
            documents.sparkSession,
            _LanguageScorer,
            dict(sorted(self.references.items())),
        )
        return with_text_metrics(
            documents,
            "text",
            lambda texts: get_scorer()(texts),
            "lang_pred string, score double",
        )

    def select(
        self,
        documents: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.4,
    ) -> DataFrame:
        """Filter to documents in ``languages`` (default: all in the model) that score at least ``min_score``."""
        scored_df = self.identify(documents.select(F.struct("*").alias("row"), "text"))
        is_target_language = F.col("lang_pred").isin(
            list(self.references if languages is None else languages)
        )
        return scored_df.filter(
            is_target_language & (F.col("score") >= min_score)
        ).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        local_frame(
            spark, self.references.items(), "lang string, reference binary"
        ).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = collect_bounded(spark.read.parquet(path), "languages", MAX_LANGUAGES)
        return cls({language: bytes(reference) for language, reference in sorted(rows)})


class _LanguageScorer:
    """Parses a batch of texts against every reference and scores languages by their weighted phrase counts."""

    def __init__(self, references: dict[str, bytes]) -> None:
        self._names = np.array([*references, UNDETERMINED], object)
        self._parsers = [CrossParser(reference) for reference in references.values()]
        self._phrase_bits = np.log2(
            [len(reference) + 256 for reference in references.values()]
        )
        self._lacks = np.ones((len(references), 256), bool)
        for unknown_mask, reference in zip(self._lacks, references.values()):
            unknown_mask[list(set(reference))] = False

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if not self._parsers:
            return {
                "lang_pred": self._names.repeat(len(texts)),
                "score": np.zeros(len(texts)),
            }
        data, offsets = _normalise(texts)
        segments, segment_lengths, segment_offsets = _build_segment_matrix(
            data, offsets
        )
        costs = (
            np.array([parser.count_phrases(segments) for parser in self._parsers])
            * self._phrase_bits[:, None]
        )
        capped_costs = np.minimum(
            costs, costs.min(axis=0) + _MAX_EXCESS_BITS + segment_lengths / 2
        )
        total_costs = np.add.reduceat(capped_costs, segment_offsets[:-1], axis=1)
        predictions = total_costs.argmin(axis=0)

        probability = 1 / np.exp(
            (total_costs.min(axis=0) - total_costs) / _BITS_PER_NAT
        ).sum(axis=0)
        lengths = np.diff(offsets)
        unknown_indices = np.flatnonzero(
            self._lacks.take(
                np.repeat(predictions.astype(np.int32) << 8, lengths) | data
            )
        )
        byte_coverage = 1 - np.diff(np.searchsorted(unknown_indices, offsets)) / lengths
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": self._names[np.where(has_letter, predictions, -1)],
            "score": probability * byte_coverage * has_letter,
        }


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 bytes and offsets, with ASCII non-letters replaced by one space around each word."""
    data, offsets = unpack(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    padded = np.insert(letters, np.concatenate([offsets[:-1], offsets[1:]]), _SPACE)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = padded == _SPACE
    is_extra_space[1:] &= is_extra_space[:-1]
    is_extra_space[offsets[:-1]] = False
    return padded[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _build_segment_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded matrix with one segment per column, the segment lengths, and each text's column offset."""
    lengths = np.diff(offsets)
    segment_offsets = offsets_of(-(-lengths // _SEGMENT_BYTES))
    segment_lengths = np.full(segment_offsets[-1], _SEGMENT_BYTES, np.int16)
    segment_lengths[segment_offsets[1:] - 1] = (lengths - 1) % _SEGMENT_BYTES + 1
    segments = np.full((len(segment_lengths), _SEGMENT_BYTES), PADDING, np.uint8)
    segments[np.arange(_SEGMENT_BYTES, dtype=np.int16) < segment_lengths[:, None]] = (
        data
    )
    return np.ascontiguousarray(segments.T), segment_lengths, segment_offsets
