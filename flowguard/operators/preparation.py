"""Feature preprocessing that converts flows to model inputs, with parameters fitted on the training set only.

Fitting is a distributed aggregation that produces a few statistics per column. These are
applied as plain column expressions and saved as small Parquet tables.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.arrays import string_array
from flowguard.operators.quantiles import column_quantiles
from flowguard.runtime import collect_bounded, run_concurrently, run_with_metrics
from flowguard.schema import CATEGORIES, FEATURES
from flowguard.sources.artifacts import load_rows, save_rows
from flowguard.sources.store import TableStore

HOUR = "hour_of_day"


def with_hour_of_day(flows: DataFrame, drop_timestamp: bool = True) -> DataFrame:
    """Add the hour of day. Models use no other time feature, as the timestamp would only leak the capture session."""
    flows = flows.withColumn(HOUR, F.hour("flow_timestamp"))
    return flows.drop("flow_timestamp") if drop_timestamp else flows


class FeatureScale(NamedTuple):
    """Quartiles and scaling divisor for one feature. The quartiles are null if it has no training values."""

    feature: str
    value_count: int
    q1: float | None
    median: float | None
    q3: float | None
    scale: float

    def scaled_sql(self, value_sql: str) -> str:
        if self.median is None:
            return "double(NULL)"
        return f"({value_sql} - double('{self.median!r}')) / double('{self.scale!r}')"


@dataclass(frozen=True)
class RobustScaler:
    """Centres each feature on its median and scales it by its interquartile range (IQR), which is robust to outliers.

    Unlike Spark ML's scaler, it supports exact quartiles and preserves the signal of near-constant
    features by dividing by 1 when the IQR is 0.
    """

    scales: tuple[FeatureScale, ...]

    TABLE = "scaler"
    SCHEMA = "feature string, value_count bigint, q1 double, median double, q3 double, scale double"

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = FEATURES, exact: bool = True
    ) -> Self:
        scales = []
        for name, (count, quartiles) in column_quantiles(
            train_df, features, [0.25, 0.5, 0.75], exact
        ).items():
            q1, median, q3 = quartiles or (None, None, None)
            scales.append(
                FeatureScale(name, count, q1, median, q3, q3 - q1 if q3 != q1 else 1.0)
            )
        return cls(tuple(scales))

    def scaled(self) -> Column:
        """Return the scaled features as an array, preserving nulls."""
        return _array(scale.scaled_sql(f"`{scale.feature}`") for scale in self.scales)

    def filled(self, columns: Sequence[str]) -> Column:
        """Return the scaled features as an array with missing values imputed.

        A feature absent from ``columns`` is treated as 0 before scaling. A null, NaN or infinite value
        becomes 0 after scaling, which corresponds to the training median.
        """

        def build_feature_sql(scale: FeatureScale) -> str:
            raw_sql = f"double(`{scale.feature}`)" if scale.feature in columns else "0D"
            return (
                f"if(abs({raw_sql}) < double('Infinity'), {scale.scaled_sql(raw_sql)}, 0D)"
                if scale.value_count
                else "0D"
            )

        return _array(map(build_feature_sql, self.scales))

    def save(self, store: TableStore) -> DataFrame:
        return save_rows(store, self.TABLE, self.scales, self.SCHEMA)

    @classmethod
    def load(cls, store: TableStore) -> Self:
        return cls(tuple(FeatureScale(*row) for row in load_rows(store, cls.TABLE)))


@dataclass(frozen=True)
class MedianImputer:
    """Imputes nulls with the training median. Columns with no training values keep their nulls."""

    medians: dict[str, float | None]

    @classmethod
    def fit(
        cls, train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
    ) -> Self:
        """Compute training medians only for columns that contain nulls in the training or test set."""
        null_columns = find_null_columns(train_df.unionByName(test_df), columns)
        quantiles = (
            column_quantiles(train_df, null_columns, [0.5]) if null_columns else {}
        )
        return cls(
            {
                name: median[0] if count else None
                for name, (count, median) in quantiles.items()
            }
        )

    def fill(self, flows: DataFrame) -> DataFrame:
        """Impute nulls. Imputed columns become doubles, since the median of integers may be fractional."""
        return flows.withColumns(
            {name: F.coalesce(name, self._median(name)) for name in self.medians}
        )

    def filled_cells(self, flows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per null value in ``flows``, with its ``feature`` and ``fill_value``."""
        fill_structs = [
            F.when(
                F.col(name).isNull(),
                F.struct(
                    F.lit(name).alias("feature"), self._median(name).alias("fill_value")
                ),
            )
            for name in self.medians
        ]
        imputations = F.array(*fill_structs).cast(
            "array<struct<feature: string, fill_value: double>>"
        )
        return flows.select(*id_columns, F.inline(imputations)).filter(
            F.col("feature").isNotNull()
        )

    def _median(self, name: str) -> Column:
        return F.lit(self.medians[name]).cast("double")


def find_null_columns(flows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` that contain nulls."""
    return observe_null_columns(
        flows, columns, lambda df: df.write.format("noop").save(mode="append")
    )[1]


def observe_null_columns[T](
    flows: DataFrame, columns: Sequence[str], action: Callable[[DataFrame], T]
) -> tuple[T, list[str]]:
    """Run ``action`` on the flows and return its result and the ``columns`` that contain nulls, in a single pass."""
    masks = {f"gaps_{i}": names for i, names in enumerate(batched(columns, 63))}
    bit_exprs = {
        mask: (
            f"if(`{name}` IS NULL, {1 << bit}L, 0L)"
            for bit, name in enumerate(masks[mask])
        )
        for mask in masks
    }
    bitmask_df = flows.withColumns(
        {mask: F.expr(" | ".join(terms)) for mask, terms in bit_exprs.items()}
    )
    result, metrics = run_with_metrics(
        bitmask_df,
        lambda df: action(df.drop(*masks)),
        **{mask: F.bit_or(mask) for mask in masks},
    )
    return result, [
        name
        for mask in masks
        for bit, name in enumerate(masks[mask])
        if (metrics[mask] or 0) >> bit & 1
    ]


@dataclass(frozen=True)
class OneHotEncoder:
    """Creates one indicator per category value seen in training. Null and unseen values encode as all zeros."""

    levels: tuple[tuple[str, str], ...]

    TABLE = "category_levels"

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str] = CATEGORIES) -> Self:
        levels_df = (
            train_df.select(F.posexplode(F.array(*columns)).alias("position", "level"))
            .dropna()
            .distinct()
        )
        return cls(
            tuple(
                (columns[i], level)
                for i, level in sorted(collect_bounded(levels_df, "category values"))
            )
        )

    @property
    def names(self) -> list[str]:
        return [f"{column}_{level}" for column, level in self.levels]

    def indicators(self, columns: Sequence[str]) -> Column:
        """Return the indicator array, with zeros for any categorical column absent from ``columns``."""

        def encode_column(name: str, levels: Iterable[tuple[str, str]]) -> Column:
            value = F.col(name) if name in columns else F.lit(None)
            # transform also excludes the enclosing wide projection from whole-stage codegen, which the JVM would not compile.
            return F.transform(
                string_array(level for _, level in levels),
                lambda level: level.eqNullSafe(value),
            )

        indicator_arrays = [
            encode_column(*category)
            for category in groupby(self.levels, key=lambda level: level[0])
        ]
        return F.concat(F.array(), *indicator_arrays).cast("array<int>")

    def encode(self, flows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Return one row per flow and indicator, with the indicator's ``column_name``."""
        indicator_map = F.map_from_arrays(
            string_array(self.names), self.indicators(flows.columns)
        )
        return flows.select(
            *id_columns, F.explode(indicator_map).alias("column_name", "indicator")
        )

    def save(self, store: TableStore) -> None:
        save_rows(store, self.TABLE, self.levels, "column_name string, level string")

    @classmethod
    def load(cls, store: TableStore) -> Self:
        return cls(tuple(load_rows(store, cls.TABLE)))


@dataclass(frozen=True)
class LabelEncoder:
    """Maps training labels, sorted by code point, to the class indices used by every model."""

    labels: tuple[str, ...]

    TABLE = "class_list"

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        return cls(tuple(sorted(class_sizes(train_df))))

    def encode(self, label: Column) -> Column:
        """Return the class index, or null for a label not seen in training."""
        return (
            F.nullif(F.array_position(string_array(self.labels), label), F.lit(0)) - 1
        ).cast("int")

    def decode(self, index: Column) -> Column:
        return F.get(string_array(self.labels), index)

    def save(self, store: TableStore) -> None:
        save_rows(
            store, self.TABLE, [(label,) for label in self.labels], "label string"
        )

    @classmethod
    def load(cls, store: TableStore) -> Self:
        return cls(tuple(label for (label,) in load_rows(store, cls.TABLE)))


def class_sizes(flows: DataFrame) -> dict[str, int]:
    return dict(collect_bounded(flows.groupBy("label").count(), "classes"))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Builds the classifier's inputs: scaled and imputed features, the unscaled hour, and one-hot indicators."""

    scaler: RobustScaler
    encoder: OneHotEncoder
    median_hour: float | None

    TABLE = "input_columns"

    @classmethod
    def fit(cls, train_df: DataFrame, exact: bool = True) -> Self:
        scaler, encoder = run_concurrently(
            train_df.sparkSession,
            lambda: RobustScaler.fit(
                with_hour_of_day(train_df), (*FEATURES, HOUR), exact
            ),
            lambda: OneHotEncoder.fit(train_df),
        )
        *scales, hour_scale = scaler.scales
        return cls(RobustScaler(tuple(scales)), encoder, hour_scale.median)

    @property
    def input_names(self) -> list[str]:
        return [
            *(scale.feature for scale in self.scaler.scales),
            HOUR,
            *self.encoder.names,
        ]

    def parts(self, flows: DataFrame, upload: bool = False) -> dict[str, Column]:
        """Return the ``features``, ``hour_of_day`` and ``indicators`` expressions, tolerating missing or extra columns.

        A missing hour defaults to the training median, or to 0 if ``upload`` is true.
        """
        columns = flows.columns
        if HOUR in columns:
            hour = F.col(HOUR).try_cast("double")
        else:
            hour = (
                F.hour("flow_timestamp") if "flow_timestamp" in columns else F.lit(None)
            )
        return {
            "features": self.scaler.filled(columns),
            HOUR: F.coalesce(
                hour, F.lit(0.0 if upload else self.median_hour).cast("double")
            ),
            "indicators": self.encoder.indicators(columns),
        }

    def inputs(self, flows: DataFrame, upload: bool = False) -> Column:
        """Concatenate all :meth:`parts` into one array, in the order of :attr:`input_names`."""
        features, hour, indicators = self.parts(flows, upload).values()
        return F.concat(
            features,
            F.array(F.coalesce(hour, F.lit(0.0))),
            indicators.cast("array<double>"),
        )

    def points(self, flows: DataFrame) -> DataFrame:
        """Return ``flow_id``, ``label`` and ``inputs`` for labelled flows."""
        return flows.select("flow_id", "label", self.inputs(flows).alias("inputs"))

    def save(self, store: TableStore) -> None:
        fill_values = [
            (name, self.median_hour if name == HOUR else 0.0)
            for name in self.input_names
        ]
        run_concurrently(
            store.spark,
            lambda: self.scaler.save(store),
            lambda: self.encoder.save(store),
            lambda: save_rows(
                store, self.TABLE, fill_values, "input_name string, fill_value double"
            ),
        )

    @classmethod
    def load(cls, store: TableStore) -> Self:
        return cls(
            *run_concurrently(
                store.spark,
                lambda: RobustScaler.load(store),
                lambda: OneHotEncoder.load(store),
                lambda: dict(load_rows(store, cls.TABLE))[HOUR],
            )
        )


def _array(sql_exprs: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(sql_exprs)})")
