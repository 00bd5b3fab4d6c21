"""Missing-data operators: constant, mean, mode and group-mean fills, row
drops, and repeatable null injection for building test inputs.

Whole-table statistics (mean, mode) are scalar subqueries: computed once by a
partial aggregation and then used as a literal, with no join and no broadcast
of anything larger than one value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesela.functions.hashing import uniform
from tesela.functions.numeric import exact_mean


def fill_constants(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls column by column with fixed values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def column_mean(df: DataFrame, col: str) -> Column:
    """Mean of the non-null values of ``col``, as a scalar subquery."""
    return df.agg(F.avg(F.col(col).cast("double"))).scalar()


def fill_mean(df: DataFrame, cols: Sequence[str], rounded: bool = False) -> DataFrame:
    """Fill nulls with the column mean (rounded half to even when asked)."""
    fills = {}
    for c in cols:
        m = column_mean(df, c)
        if rounded:
            m = F.bround(m, 0)
        fills[c] = F.coalesce(F.col(c), m.cast(df.schema[c].dataType))
    return df.withColumns(fills)


def column_mode(df: DataFrame, col: str) -> Column:
    """Most frequent non-null value; a tie goes to the smallest value.

    Counting is a partial aggregation per value; only the counts table takes
    part in the final pick.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias("_mode"))
    return best.scalar()


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's mode."""
    return df.withColumns({c: F.coalesce(F.col(c), column_mode(df, c)) for c in cols})


def fill_group_mean(df: DataFrame, col: str, key: str) -> DataFrame:
    """Fill nulls with the mean of ``col`` among rows with the same ``key``.

    The means are a partial aggregation (one row per key) joined back; with a
    hot key the big side of that join is split by adaptive skew handling,
    instead of buffering the whole key in one window task.
    """
    means = df.groupBy(key).agg(exact_mean(col).alias("_group_mean"))
    return (df.join(means, on=key, how="left")
            .withColumn(col, F.coalesce(F.col(col), F.col("_group_mean")))
            .drop("_group_mean"))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column (or in ``subset``); NaN is a value."""
    return df.where(reduce(and_, [F.col(f"`{c}`").isNotNull() for c in subset or df.columns]))


def inject_nulls(df: DataFrame, cols: Sequence[str], key: str, rate: float, seed: int) -> DataFrame:
    """Blank a repeatable share ``rate`` of the cells of ``cols``.

    Each cell's fate depends only on ``seed``, the column name and the row's
    ``key``, so reruns and repartitioning give identical output, and columns
    draw independently.
    """
    return df.withColumns({
        c: F.when(uniform(seed, c, F.col(key)) >= F.lit(rate), F.col(c)) for c in cols
    })
