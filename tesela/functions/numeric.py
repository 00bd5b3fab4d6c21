"""Numeric helpers: order-independent money sums and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are summed as decimals with ten fractional digits, so a total does
# not depend on how rows were partitioned or in which order tasks finished.
EXACT_SUM_TYPE = "decimal(38,10)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def exact_sum(col: Column | str) -> Column:
    """Sum of a double column, identical on every run and partitioning.

    NaN and infinity make the sum NaN or infinite, as in Spark's own ``sum``.
    Values too large for the decimal type are added as doubles.
    """
    value = _c(col).cast("double")
    fits = F.abs(value) < F.lit(1e20)  # NaN compares as larger than any number
    total = F.sum(F.when(fits, value).cast(EXACT_SUM_TYPE)).cast("double")
    others = F.sum(F.when(~fits, value))
    return F.when(others.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + others)


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values, using :func:`exact_sum`."""
    return exact_sum(col) / F.count(_c(col))


def round_half_even(col: Column | str, scale: int = 0) -> Column:
    """Banker's rounding kept as a double (1500.5 -> 1500, 1501.5 -> 1502)."""
    return F.bround(_c(col), scale).cast("double")


def floor_double(col: Column | str) -> Column:
    """Largest whole number not above the value, as a double."""
    return F.floor(_c(col)).cast("double")
