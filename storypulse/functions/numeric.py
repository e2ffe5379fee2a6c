"""Numeric expressions that return null for undefined results instead of NaN or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)

_BIGINT_LIMIT = float(2**63)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value.cast("double")) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def log_engagement(note_count: Column) -> Column:
    """Return ``ln(1 + count)``, the scale used to model engagement, or null for hidden (negative) counts."""
    return when(note_count >= 0, log1p(note_count))


def estimated_count(log_notes: Column) -> Column:
    """Convert log engagement back to an unrounded count."""
    return expm1(log_notes)


def truncated_count(count: Column) -> Column:
    """Truncate a count towards zero, returning null if it is not finite or overflows a bigint."""
    return when(
        (count >= -_BIGINT_LIMIT) & (count < _BIGINT_LIMIT), count.try_cast("bigint")
    )


def rounded_count(count: Column) -> Column:
    """Round a count half to even, returning null if it is not finite or overflows a bigint."""
    return truncated_count(rint(count))


def varies(value: Column) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values.

    Variance is unreliable for this check because merging partial aggregates introduces floating-point error.
    """
    return F.min(value) < F.max(value)


def correlation_from_covariance(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    """Return Pearson's r, clamped to [-1, 1] to absorb rounding error, or null if either variance is null or 0."""
    r = try_divide(covariance, sqrt(x_variance) * sqrt(y_variance))
    return when(is_finite(r), greatest(least(r, lit(1.0)), lit(-1.0)))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate Pearson's r over rows where both values are non-null; null if either is constant over those rows."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    return correlation_from_covariance(
        covar_pop(x, y), when(varies(x), var_pop(x)), when(varies(y), var_pop(y))
    )
