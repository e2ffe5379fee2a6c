"""Preprocessing of the feature table: label encoding, row validation, scaling, class weights and detrending.

Parameters learned from data are held in small objects with their own fit step, so training, batch scoring and
streaming all apply the same transformations.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    regr_slope,
    row_number,
    stddev_pop,
    when,
)

from storypulse.domain import MODEL_INPUTS, TIERS
from storypulse.functions.arrays import literal_map
from storypulse.functions.labels import encode_label
from storypulse.functions.numeric import finite_or_null, is_finite, varies
from storypulse.operators.reshape import collect_at_most, unpivot_columns

# Maps each label column to the model input column that holds its encoded value.
CODE_COLUMNS = {"sentiment_label": "sentiment_enc", "topic_label": "topic_enc"}
_MAX_LABELS = 100_000


def label_codes(features: DataFrame) -> DataFrame:
    """Assign zero-based codes to each label column's distinct values, in code-point order with null last."""
    window = Window.partitionBy("feature").orderBy(asc_nulls_last("label"))
    return (
        features.unpivot([], list(CODE_COLUMNS), "feature", "label")
        .groupBy("feature", "label")
        .agg(count("*").alias("posts"))
        .select(
            "feature", (row_number().over(window) - 1).alias("code"), "label", "posts"
        )
    )


@dataclass(frozen=True)
class LabelCodings:
    """Fitted label encodings: the labels of each label column, ordered by code."""

    labels: Mapping[str, Sequence[str | None]]

    @classmethod
    def from_table(cls, codes: DataFrame) -> "LabelCodings":
        """Load the encodings from a table produced by :func:`label_codes`."""
        rows = sorted(
            collect_at_most(
                codes.select("feature", "code", "label"), _MAX_LABELS, "distinct labels"
            )
        )
        return cls(
            {
                column: [row.label for row in rows if row.feature == column]
                for column in CODE_COLUMNS
            }
        )

    def code(self, column: str, label: Column) -> Column:
        """Encode ``label`` using the encoding for ``column``. Unseen labels become null."""
        known_labels = list(self.labels[column])
        null_code = known_labels.index(None) if None in known_labels else None
        return when(label.isNull(), lit(null_code)).otherwise(
            encode_label(label, known_labels[:null_code])
        )


def fit_label_codings(features: DataFrame) -> LabelCodings:
    """Fit the label encodings on all rows, including those that are invalid for training."""
    return LabelCodings.from_table(label_codes(features))


def with_label_codes(features: DataFrame, codings: LabelCodings) -> DataFrame:
    """Add ``sentiment_enc`` and ``topic_enc``."""
    return features.withColumns(
        {
            code: codings.code(column, col(column))
            for column, code in CODE_COLUMNS.items()
        }
    )


def _rejection_reason() -> Column:
    """Return the reason a row is invalid for training, or null if it is valid."""
    required = [
        "log_notes",
        *(name for name in MODEL_INPUTS if name not in CODE_COLUMNS.values()),
    ]
    checks = [
        f"if(abs(double({name})) < double('inf'), NULL, '{name} is missing or not finite')"
        for name in required
    ]
    return when(col("tier").isin(*TIERS), coalesce(*map(expr, checks))).otherwise(
        "tier is missing or unknown"
    )


def filter_valid_rows(features: DataFrame) -> DataFrame:
    """Return the rows that have a known tier, a finite target and finite inputs."""
    return features.filter(_rejection_reason().isNull())


def filter_invalid_rows(features: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the first failed check as ``reason``."""
    return features.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def training_rows(
    features: DataFrame, codings: LabelCodings | None = None
) -> DataFrame:
    """Return the valid rows with their encoded label columns and ``tier_enc`` added."""
    encoded = with_label_codes(
        filter_valid_rows(features), codings or fit_label_codings(features)
    )
    return encoded.withColumn("tier_enc", encode_label(col("tier")))


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each input's mean and population standard deviation (0 for a constant input)."""

    inputs: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def identity(cls, inputs: Sequence[str]) -> "Scaler":
        """Return a no-op scaler for tree models, whose splits are scale-invariant."""
        return cls(list(inputs), [0.0] * len(inputs), [1.0] * len(inputs))

    def columns(self) -> dict[str, Column]:
        """Return the standardised columns keyed by input name. A constant input becomes 0."""
        return dict(zip(self.inputs, map(expr, self._formulas())))

    def vector(self) -> Column:
        """Return the scaled inputs as a single array column."""
        return expr(f"array({', '.join(self._formulas())})")

    def scaled(self, values: Mapping[str, float]) -> list[float]:
        """Scale Python values the same way as :meth:`vector`, using NaN for inputs missing from ``values``."""
        return [
            (
                math.nan
                if name not in values
                else (values[name] - mean) / stddev if stddev else 0.0
            )
            for name, mean, stddev in zip(self.inputs, self.means, self.deviations)
        ]

    def _formulas(self) -> list[str]:
        return [
            f"(`{name}` - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for name, mean, stddev in zip(self.inputs, self.means, self.deviations)
        ]


def fit_scaler(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> Scaler:
    """Compute each input's mean and standard deviation in a single pass."""
    stddev = when(varies(col("value")), stddev_pop("value")).otherwise(0.0)
    stats = (
        unpivot_columns(df, [], inputs)
        .groupBy("feature")
        .agg(avg("value"), stddev)
        .collect()
    )
    moments = {name: moments for name, *moments in stats}
    means, stddevs = zip(*(moments.get(name, (0.0, 0.0)) for name in inputs))
    return Scaler(list(inputs), list(means), list(stddevs))


def tier_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count of each tier present in ``df``, in tier order."""
    sizes = dict(df.filter(col("tier").isin(*TIERS)).groupBy("tier").count().collect())
    return {tier: sizes[tier] for tier in TIERS if tier in sizes}


def balanced_class_weights(sizes: Mapping[str, int]) -> dict[str, float]:
    """Return per-row weights that give every tier the same total weight and sum to the overall row count."""
    return {
        tier: sum(sizes.values()) / (len(sizes) * size) for tier, size in sizes.items()
    }


def with_class_weight(df: DataFrame) -> DataFrame:
    """Keep the rows with a known tier, and add the tier's row count ``tier_posts`` and balanced class ``weight``."""
    sizes, tier = tier_sizes(df), col("tier")
    return df.filter(tier.isin(*TIERS)).withColumns(
        {
            "tier_posts": literal_map(sizes, "string", "bigint")[tier],
            "weight": literal_map(balanced_class_weights(sizes), "string", "double")[
                tier
            ],
        }
    )


@dataclass(frozen=True)
class YearTrend:
    """A least-squares fit of ``log_notes`` on ``year``. The means are None if no row had both values."""

    mean_year: float | None
    mean_log_notes: float | None
    slope: float

    def at(self, year: Column) -> Column:
        """Return the fitted value for ``year``."""
        return (
            lit(self.mean_log_notes) + self.slope * (year - lit(self.mean_year))
        ).cast("double")


def fit_year_trend(features: DataFrame) -> YearTrend:
    """Fit the platform-wide linear trend in engagement by year. The slope is 0 if there is only one year."""
    slope = when(varies(col("year")), regr_slope("log_notes", "year")).otherwise(0.0)
    valid = features.filter(col("year").isNotNull() & is_finite(col("log_notes")))
    return YearTrend(*valid.agg(avg("year"), avg("log_notes"), slope).first())


def with_detrended(features: DataFrame, trend: YearTrend | None = None) -> DataFrame:
    """Add ``trend``, the fitted value for the row's year, and ``detrended``, ``log_notes`` minus the trend."""
    expected = (trend or fit_year_trend(features)).at(col("year"))
    return features.withColumns(
        {"trend": expected, "detrended": finite_or_null(col("log_notes") - expected)}
    )
