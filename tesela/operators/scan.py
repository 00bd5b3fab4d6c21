"""Running (prefix) computations that never put a whole key, or the whole
table, into one task.

A window such as ``sum(x) over (partition by user order by seq)`` sends every
row of a user to one task, and with no partition at all it sends the whole
table to one task.  Here the ordering key is cut into contiguous chunks
(by default ranges of the order key with about equally many rows):

1. inside each ``(by, chunk)`` slice a small window computes the local running
   value;
2. each slice is reduced to one summary row (a partial aggregate, combined
   map-side);
3. the summaries, one row per slice, are scanned per ``by`` key to get what
   every earlier slice carries in;
4. that carry is joined back on ``(by, chunk)`` and combined with the local
   value.

A hot key therefore spreads over as many tasks as it has chunks, and the only
data that is scanned per key is its chunk summaries.  All supported
combinations are associative, so the result equals a sequential scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesela.session import materialize

_HOW = ("sum", "min", "max", "last", "count")


def chunk_of(order: str, width: int) -> Column:
    """Chunks of a fixed width along a numeric ordering key."""
    return F.floor(F.col(order) / F.lit(width))


def with_chunks(df: DataFrame, order: str, name: str = "_chunk") -> DataFrame:
    """Add a chunk column: contiguous ranges of ``order`` with about equally many rows.

    Spark samples the key to cut one range for each shuffle partition, so gaps
    and outliers in the key do not fill one chunk with most of the rows.  The
    rows are written once, because a second sample could cut them elsewhere.
    """
    return materialize(df.repartitionByRange(order).withColumn(name, F.spark_partition_id()))


def prefix_scan(
    df: DataFrame,
    value: str | None,
    how: str,
    order: str,
    out: str,
    by: Sequence[str] = (),
    chunk: Column | None = None,
    reverse: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``out``: the running ``how`` of ``value`` along ``order``.

    ``how`` is ``sum`` (nulls count as 0), ``count`` (rows; ``value`` unused),
    ``min``, ``max`` (nulls ignored) or ``last`` (last non-null value, i.e. a
    forward fill).  ``reverse`` runs from the end of the order; ``inclusive``
    says whether the current row takes part.  ``order`` must be unique within
    ``by`` and ``chunk`` must be non-decreasing along ``order``.
    """
    return prefix_scans(df, [(value, how, out, inclusive)], order, by=by, chunk=chunk, reverse=reverse)


def prefix_scans(
    df: DataFrame,
    specs: Sequence[tuple],
    order: str,
    by: Sequence[str] = (),
    chunk: Column | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Several running values along the same order in one pass.

    ``specs`` holds ``(value, how, out, inclusive)`` tuples as in
    :func:`prefix_scan`, optionally with a fifth element that overrides
    ``reverse`` for that value.  They share one shuffle, one summary
    aggregate and one join, whichever direction each runs in.
    """
    by = list(by)
    ck = "_scan_chunk"
    base = with_chunks(df, order, ck) if chunk is None else df.withColumn(ck, chunk)
    locals_, summaries, carries, results = {}, [], [], {}
    for n, spec in enumerate(specs):
        value, how, out, inclusive = spec[:4]
        backward = spec[4] if len(spec) > 4 else reverse
        o = F.col(order).desc() if backward else F.col(order).asc()
        c_order = F.col(ck).desc() if backward else F.col(ck).asc()
        w_carry = Window.partitionBy(*by).orderBy(c_order).rowsBetween(Window.unboundedPreceding, -1)
        if how not in _HOW:
            raise ValueError(f"unknown scan {how!r}")
        v = F.lit(1).cast("bigint") if how == "count" else F.col(value)
        frame_end = Window.currentRow if inclusive else -1
        w_local = Window.partitionBy(*by, ck).orderBy(o).rowsBetween(Window.unboundedPreceding, frame_end)
        part, lc, cc = f"_scan_part{n}", f"_scan_local{n}", f"_scan_carry{n}"
        if how in ("sum", "count"):
            locals_[lc] = F.sum(F.coalesce(v, F.lit(0))).over(w_local)
            summaries.append(F.sum(F.coalesce(v, F.lit(0))).alias(part))
            carries.append(F.sum(part).over(w_carry).alias(cc))
            results[out] = F.coalesce(F.col(lc), F.lit(0)) + F.coalesce(F.col(cc), F.lit(0))
        elif how in ("min", "max"):
            agg = F.min if how == "min" else F.max
            combine = F.least if how == "min" else F.greatest
            locals_[lc] = agg(v).over(w_local)
            summaries.append(agg(v).alias(part))
            carries.append(agg(part).over(w_carry).alias(cc))
            results[out] = combine(F.col(lc), F.col(cc))
        else:
            pick = F.min_by if backward else F.max_by
            locals_[lc] = F.last(v, ignorenulls=True).over(w_local)
            summaries.append(pick(v, F.when(v.isNotNull(), F.col(order))).alias(part))
            carries.append(F.last(part, ignorenulls=True).over(w_carry).alias(cc))
            results[out] = F.coalesce(F.col(lc), F.col(cc))

    with_local = base.withColumns(locals_)
    # summaries are taken from the windowed rows, so the input is shuffled
    # once and both branches below read the same exchange
    summary = with_local.groupBy(*by, ck).agg(*summaries)
    keys = [*by, ck]
    carry = summary.select(*[F.col(k).alias(f"_scan_key_{k}") for k in keys], *carries)
    # null-safe: a null grouping key is a key like any other
    cond = [F.col(k).eqNullSafe(F.col(f"_scan_key_{k}")) for k in keys]
    joined = with_local.join(carry, on=cond, how="left")
    helper = [ck, *locals_, *[f"_scan_carry{n}" for n in range(len(specs))], *[f"_scan_key_{k}" for k in keys]]
    return joined.withColumns(results).drop(*helper)


def forward_fill(df: DataFrame, cols: Sequence[str], order: str, by: Sequence[str] = (),
                 chunk: Column | None = None) -> DataFrame:
    """Replace nulls in ``cols`` by the last earlier non-null value along ``order``.

    Leading nulls stay null.  All columns are filled in one scan pass, and
    the whole table is never moved into one task when ``by`` is empty.
    """
    specs = [(c, "last", f"_ff_{c}", True) for c in cols]
    out = prefix_scans(df, specs, order, by=by, chunk=chunk)
    return out.withColumns({c: F.col(f"_ff_{c}") for c in cols}).drop(*[f"_ff_{c}" for c in cols])


def row_position(df: DataFrame, order: str, out: str = "position", by: Sequence[str] = (),
                 chunk: Column | None = None) -> DataFrame:
    """1-based position of each row along a unique ``order`` (within ``by``)."""
    return prefix_scan(df, None, "count", order, out, by=by, chunk=chunk)
