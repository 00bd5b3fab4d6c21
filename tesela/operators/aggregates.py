"""Aggregations and table profiles.

Every statistic is computed with partial (map-side) aggregation; exact
quantiles are found by narrowing the range of values around them, never by
gathering a column into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesela.operators.scan import prefix_scan


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column with its number of nulls, in one pass."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return _columns_to_rows(counts, df.columns, "nulls")


def _columns_to_rows(one_row: DataFrame, cols: Sequence[str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(value))
                      for c in cols])
    return one_row.select(F.inline(pairs))


def table_profile(df: DataFrame) -> DataFrame:
    """Shape and type of a table: one row per column with position, Spark SQL
    type name, row count, non-null count and total cell count."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"),
            F.col(f"nn_{i}").alias("non_null"),
            (F.col("_rows") * F.lit(len(cols))).alias("cells"),
        )
        for i, c in enumerate(cols)
    ])
    return stats.select(F.inline(entries))


def describe_basic(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample standard deviation, min and max per column, typed."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols
    ])
    return one.select(F.inline(entries))


def quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles of numeric columns by linear interpolation (as pandas): ``column_name, q0, q1, ...``.

    For ``n`` values sorted as v0..v(n-1), quantile q sits at position
    ``q*(n-1)``, between two neighbours.  A first pass keeps a sketch of fixed
    size for each column and gives a narrow range of values that must hold both
    neighbours.  A second pass counts the values below the range, and each
    distinct value inside it; only these few are ranked, by a chunked running
    count.  Values may lie as close together as they like.  Columns without
    values have null quantiles.
    """
    # The sketch's rank is off by at most n / accuracy; the rest leaves room for rounding.
    slack = 3.0 / accuracy
    edges = [min(max(q + side * slack, 0.0), 1.0) for q in qs for side in (-1, 1)]
    x = {c: F.col(f"`{c}`").cast("double") for c in cols}
    sketch = df.agg(*[f(x[c]).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (
        ("n", F.count), ("lo", F.min), ("hi", F.max), ("e", lambda v: F.percentile_approx(v, edges, accuracy)))]).first()
    ranges = []
    for i, c in enumerate(cols):
        for j, q in enumerate(qs):
            if sketch[f"n{i}"]:
                # A short column is ranked as a whole, since the slack may be less than one row.
                short = sketch[f"n{i}"] < accuracy
                low = sketch[f"lo{i}"] if short or edges[2 * j] == 0 else sketch[f"e{i}"][2 * j]
                high = sketch[f"hi{i}"] if short or edges[2 * j + 1] == 1 else sketch[f"e{i}"][2 * j + 1]
                ranges.append((c, i, j, q * (sketch[f"n{i}"] - 1), float(low), float(high)))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    if not ranges:
        return names.select("column_name", *[F.lit(None).cast("double").alias(f"q{j}") for j in range(len(qs))])

    # A value below a range is counted there without being told apart; one above it is left out.
    inside = F.array(*[
        F.when(x[c] <= high, F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(at).alias("at"),
                                      F.when(x[c] >= low, x[c]).alias("v")))
        for c, i, j, at, low, high in ranges])
    counts = (df.select(F.inline(F.array_compact(inside))).groupBy("i", "j", "at", "v").agg(F.count(F.lit(1)).alias("n")))
    # Nulls sort first, so the values below each range take the first ranks.
    ranked = prefix_scan(counts, "n", "sum", "v", "above", by=["i", "j"])

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("above") - F.col("n") <= rank) & (rank < F.col("above")), F.col("v")))

    found = ranked.groupBy("i", "j", "at").agg(value_at(F.floor("at")).alias("a"), value_at(F.ceil("at")).alias("b"))
    part = F.col("at") - F.floor("at")
    # Equal neighbours need no interpolation, which infinite ones would turn into NaN.
    value = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + part * (F.col("b") - F.col("a")))
    label = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("i") + 1)
    rows = found.groupBy(label.alias("column_name")).agg(
        *[F.max(F.when(F.col("j") == j, value)).alias(f"q{j}") for j in range(len(qs))])
    return names.join(rows, "column_name", "left")


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float]) -> DataFrame:
    """One row with columns ``q0, q1, ...``: the interpolated quantiles of ``col``
    (null when it has no values)."""
    return quantiles(df, [col], qs).drop("column_name")


def to_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, v`` rows: one per input row and listed column, as doubles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.inline(pairs))


def describe_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per
    column."""
    long = to_long(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = quantiles(df, cols, (0.25, 0.5, 0.75))
    return (basic.join(quart, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", F.col("q0").alias("p25"),
                    F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max"))


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Quartiles with bounded rank error (about ``1/accuracy`` of n).

    ``percentile_approx`` keeps a fixed-size sketch per task and merges them,
    so memory does not grow with the input; exact count, min and max ride in
    the same pass.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__q")[0].alias("p25"),
                 F.col(f"{c}__q")[1].alias("p50"), F.col(f"{c}__q")[2].alias("p75"),
                 F.col(f"{c}__max").alias("max"))
        for c in cols
    ])
    return one.select(F.inline(entries))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys held by two or more rows, with the number of rows and whether all
    those rows are identical (what a unique index would reject)."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != key]
    # The hash skips nulls, so it takes in which columns are null as well.
    row = F.xxhash64(*rest, *[c.isNull() for c in rest])
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_least"), F.max(row).alias("_most"))
            .filter(F.col("copies") >= 2)
            .select(key, "copies", (F.col("_least") == F.col("_most")).alias("identical")))


def bucket_counts(df: DataFrame, col: str, bounds: Sequence[float], default: str,
                  measures: dict[str, Column]) -> DataFrame:
    """Group rows into ``[lo, hi)`` buckets named by their lower bound.

    Values outside every bucket, including nulls, go to ``default``; empty
    buckets are absent.
    """
    c = F.col(col)
    label = F.lit(default)
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        name = str(int(lo)) if float(lo).is_integer() else str(lo)
        label = F.when((c >= lo) & (c < hi), F.lit(name)).otherwise(label)
    return df.withColumn("bucket", label).groupBy("bucket").agg(
        *[m.alias(n) for n, m in measures.items()])
