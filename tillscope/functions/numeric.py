"""Numeric expressions that correctly handle NaN, infinities, negative values and very large counts."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above every number), and null for null input."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def truncate(value: Column) -> Column:
    """Truncate toward zero, preserving the data type to avoid overflow."""
    return value - value % 1


def floor_to(value: Column, width: int) -> Column:
    """Round ``value`` down to the nearest multiple of the integer ``width``."""
    remainder = value % width
    return value - remainder - F.when(remainder < 0, width).otherwise(0)


def mean_of(value: Column | str) -> Column:
    """Return the mean aggregate, clamped to [min, max] so that constant values have no rounding error."""
    return F.least(F.greatest(F.avg(value), F.min(value)), F.max(value))


def double_sql(value: float) -> str:
    """Return a SQL double literal that round-trips ``value`` exactly."""
    return f"double('{float(value)!r}')"


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products of counts stay exact."""
    return count.cast("decimal(38,0)")


def compare_ratio(count: Column, total: Column, threshold: float) -> Column:
    """Return a number with the sign of ``count / total - threshold``, using exact arithmetic.

    The threshold is interpreted as its decimal string representation, so 1 / 10 equals 0.1 exactly.
    """
    ratio = Fraction(str(threshold))
    return (
        to_wide_decimal(count) * ratio.denominator
        - to_wide_decimal(total) * ratio.numerator
    )


def min_count_for_share(total: Column, share: float) -> Column:
    """Return ``ceil(total * share)``, using exact arithmetic."""
    ratio = Fraction(str(share))
    scaled = to_wide_decimal(total) * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def uniform_hash(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1), deterministic regardless of partitioning or retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)
