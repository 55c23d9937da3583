"""A document quality classifier: ordinal regression on hashed text features, trained on graded ratings."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.functions.numeric import SEED, draw, uniform
from flowguard.llm.buffers import owners, pack, unpack
from flowguard.llm.execution import (
    stored,
    materialise_lookup,
    text_or_empty,
    text_chunk_slices,
    with_text_metrics,
)
from flowguard.llm.ordinal import fit_ordinal, score_gradients, tail_probabilities
from flowguard.llm.text_features import (
    NUM_SURFACE_FEATURES,
    SparseRows,
    extract_text_features,
)
from flowguard.runtime import collect_bounded, local_frame, run_with_metrics

MAX_GRADES = 1_000

_GRID = 1 << 12
_FEATURE_SCHEMA = "grade int, draw bigint, columns binary, values binary"
_MODEL_SCHEMA = "grades array<int>, thresholds array<double>, columns array<int>, weights array<double>, hash_bits int"


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Hyperparameters and sampling limits for training a quality model.

    Training uses a random sample of the rated rows, capped at about ``sample_rows`` rows and ``sample_bytes``
    of text; smaller inputs are used in full. ``l1`` and ``l2`` are regularisation penalties on the summed loss:
    a word gets a nonzero weight only if about ``l1`` ratings depend on it. The active set of word features may
    triple in each of up to ``widenings`` rounds.
    """

    sample_rows: int = 30_000
    sample_bytes: int = 96 << 20
    hash_bits: int = 22
    l1: float = 1.5
    l2: float = 0.1
    widenings: int = 12
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted ordinal model: the observed grades in ascending order, their thresholds, and sparse feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    hash_bits: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        ratings: DataFrame,
        settings: QualityTrainingSettings = QualityTrainingSettings(),
    ) -> Self:
        """Train on documents joined to ``ratings`` by ``doc_id``. The label is an integer ``grade``; higher is better.

        Ratings containing nulls are ignored, and a document with several ratings gets the lowest. Null text is
        treated as empty. With a single grade the model always predicts it; with none it predicts null and
        selects every document.
        """
        sample_df = _sample_rated_documents(documents, ratings, settings)
        features_df = stored(
            sample_df.mapInArrow(
                partial(_featurise, settings.hash_bits), _FEATURE_SCHEMA
            )
        )
        grade_counts = sorted(
            collect_bounded(features_df.groupBy("grade").count(), "grades", MAX_GRADES)
        )
        grades, counts = np.array(grade_counts, int).reshape(-1, 2).T
        cumulative_counts = np.cumsum(counts)[:-1]
        log_odds = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
        model = cls(grades, log_odds, np.empty(0, int), np.empty(0), settings.hash_bits)
        # The L1 penalty leaves most weights at zero, so start with only the surface features and let the
        # executors find the few word features whose gradient is large enough to enter the active set.
        new_columns = np.arange(NUM_SURFACE_FEATURES)
        for _ in range(settings.widenings if len(grades) > 1 else 0):
            model = model._refitted(features_df, new_columns, settings)
            if not len(
                new_columns := model._promising_columns(features_df, settings.l1)
            ):
                break
        return model

    def rate(self, documents: DataFrame, min_grade: int) -> DataFrame:
        """Score the full ``text``, adding ``expected_grade`` and ``tail_probability``, i.e. ``P(grade >= min_grade)``.

        Null text is treated as empty, and identical texts get identical values. A model trained without ratings
        returns a null expected grade and a probability of 1. All rows and other columns are preserved; existing
        columns with either output name are replaced. Does not shuffle.
        """
        schema = "expected_grade double, tail_probability double"
        return with_text_metrics(
            documents, "text", partial(self._rate_texts, min_grade), schema
        )

    def select(
        self, documents: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to documents where ``P(grade >= min_grade)`` is at least ``min_probability``, leaving columns unchanged."""
        scored_df = self.rate(
            documents.select(F.struct("*").alias("row"), "text"), min_grade
        )
        return scored_df.filter(F.col("tail_probability") >= min_probability).select(
            "row.*"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = [
            array.tolist()
            for array in (self.grades, self.thresholds, self.columns, self.weights)
        ]
        local_frame(spark, [(*arrays, self.hash_bits)], _MODEL_SCHEMA).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        grades, thresholds, columns, weights, hash_bits = spark.read.parquet(
            path
        ).first()
        return cls(
            np.array(grades, int),
            np.array(thresholds),
            np.array(columns, int),
            np.array(weights),
            hash_bits,
        )

    def _promising_columns(self, features_df: DataFrame, l1: float) -> np.ndarray:
        """Return the top inactive columns whose absolute gradient exceeds ``l1``, largest first.

        The result is empty unless at least one gradient exceeds the penalty by a clear margin.
        """
        gradients_df = features_df.mapInArrow(self._slopes, "column int, slope double")
        candidates_df = (
            gradients_df.groupBy("column")
            .agg(F.abs(F.sum("slope")).alias("slope"))
            .filter(F.col("slope") > l1)
        )
        top_candidates = (
            candidates_df.orderBy(F.desc("slope"), "column")
            .limit(max(512, 2 * len(self.columns)))
            .toArrow()
        )
        columns, abs_gradients = (
            column.to_numpy() for column in top_candidates.columns
        )
        return columns if abs_gradients.max(initial=0) > 1.5 * l1 else columns[:0]

    def _slopes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield this partition's gradient for the inactive columns, quantised so summation order does not matter."""
        weights, gradient = self._all_weights(), 0
        for batch in batches:
            features = _to_sparse_rows(batch)
            grades = np.searchsorted(self.grades, batch["grade"])
            score_grad = score_gradients(
                features.times(weights), self.thresholds, grades
            )
            gradient += features.transposed_times(
                np.round(score_grad * _GRID) / _GRID, len(weights)
            )
        columns = np.flatnonzero((gradient != 0) & (weights == 0)).astype(np.int32)
        if len(columns):
            yield pa.record_batch({"column": columns, "slope": gradient[columns]})

    def _refitted(
        self,
        features_df: DataFrame,
        new_columns: np.ndarray,
        settings: QualityTrainingSettings,
    ) -> Self:
        columns = np.append(self.columns, new_columns)
        active_features = (
            features_df.mapInArrow(partial(_select_features, columns), _FEATURE_SCHEMA)
            .toArrow()
            .sort_by("draw")
        )
        initial_params = (
            np.append(self.weights, np.zeros(len(new_columns))),
            self.thresholds,
        )
        grades = np.searchsorted(self.grades, active_features["grade"])
        weights, thresholds = fit_ordinal(
            _to_sparse_rows(active_features),
            grades,
            *initial_params,
            settings.l1,
            settings.l2,
        )
        return replace(
            self,
            thresholds=thresholds,
            columns=columns[weights != 0],
            weights=weights[weights != 0],
        )

    def _all_weights(self) -> np.ndarray:
        weights = np.zeros(NUM_SURFACE_FEATURES + (1 << self.hash_bits), np.float32)
        weights[self.columns] = self.weights
        return weights

    def _rate_texts(
        self, min_grade: int, texts: pa.Array
    ) -> dict[str, np.ndarray | pa.Array]:
        if not len(self.grades):
            return {
                "expected_grade": pa.nulls(len(texts), pa.float64()),
                "tail_probability": np.ones(len(texts)),
            }
        tail_probs = tail_probabilities(
            extract_text_features(texts, self.hash_bits).times(self._all_weights()),
            self.thresholds,
        )
        return {
            "expected_grade": (-np.diff(tail_probs) * self.grades).sum(axis=1),
            "tail_probability": tail_probs[:, np.searchsorted(self.grades, min_grade)],
        }


def _sample_rated_documents(
    documents: DataFrame, ratings: DataFrame, settings: QualityTrainingSettings
) -> DataFrame:
    grades_df = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .dropna()
    )
    sampled_df = grades_df.filter(
        uniform(settings.seed, "rating", "doc_id") * grades_df.count()
        < settings.sample_rows
    )
    joined_df = documents.select("doc_id", text_or_empty()).join(
        materialise_lookup(sampled_df)[0], "doc_id"
    )
    rated_df, metrics = run_with_metrics(
        joined_df.distinct(), stored, size=F.sum(F.octet_length("text") + 64)
    )
    in_sample = (
        uniform(settings.seed, "text", "doc_id", "text") * (metrics["size"] or 0)
        < settings.sample_bytes
    )
    return rated_df.filter(in_sample).select(
        "text", "grade", draw(settings.seed, "order", "doc_id", "text")
    )


def _featurise(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch[0]):
            texts, grades, sort_keys = batch[chunk].columns
            features = extract_text_features(texts, hash_bits)
            order = np.argsort(features.rows, kind="stable")
            offsets = np.searchsorted(features.rows[order], np.arange(len(texts) + 1))
            packed = {
                "columns": pack(features.columns[order], offsets),
                "values": pack(features.values[order], offsets),
            }
            yield pa.record_batch({"grade": grades, "draw": sort_keys, **packed})


def _select_features(
    wanted: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep only the ``wanted`` feature columns, reindexed by their position in ``wanted``."""
    for batch in batches:
        (columns, offsets), (values, _) = unpack(batch["columns"], np.int32), unpack(
            batch["values"], np.float32
        )
        new_indices = pc.index_in(columns, pa.array(wanted, pa.int32()))
        selected_entries = np.flatnonzero(new_indices.is_valid())
        offsets = np.searchsorted(selected_entries, offsets)
        packed = {
            "columns": pack(new_indices.drop_null().to_numpy(), offsets),
            "values": pack(values[selected_entries], offsets),
        }
        yield pa.record_batch(
            {"grade": batch["grade"], "draw": batch["draw"], **packed}
        )


def _to_sparse_rows(batch: pa.Table | pa.RecordBatch) -> SparseRows:
    (columns, offsets), (values, _) = unpack(batch["columns"], np.int32), unpack(
        batch["values"], np.float32
    )
    return SparseRows(owners(offsets), columns.astype(np.intp), values, len(batch))
