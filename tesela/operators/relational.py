"""Row-level operators: de-duplication, first-match, masking, ranking, sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesela.functions.hashing import key_hash
from tesela.operators.scan import row_position


def once_per_key(df: DataFrame, key: str | Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key, for inputs whose rows with equal keys are copies.

    Projecting first means only the needed columns are shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if cols is not None:
        df = df.select(*dict.fromkeys([*keys, *cols]))
    return df.dropDuplicates(keys)


def mask_cells(df: DataFrame, expected: dict[str, object]) -> DataFrame:
    """Keep every row; a checked cell that differs from its expected value becomes null."""
    return df.withColumns({c: F.when(F.col(c) == F.lit(v), F.col(c)) for c, v in expected.items()})


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each group by ``order``; ties add no rows.

    Filtering on ``row_number`` lets Spark plan a per-group limit
    (WindowGroupLimit) that trims rows before the final sort of each group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """Global top ``k`` by ``order``, numbered 1..k.

    ``orderBy().limit()`` is executed as a distributed take-ordered: each task
    keeps its k best rows, so only k rows per task reach the final merge.
    The numbering runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def sample_exact(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` distinct keys (all if fewer), repeatable for ``seed``.

    Every key gets a seeded hash; the n smallest hashes win.  ``df.sample``
    is not exact and depends on partitioning; this depends only on the keys.
    """
    h = key_hash(seed, F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def slice_positions(df: DataFrame, order: str, start: int, stop: int,
                    position_col: str = "position") -> DataFrame:
    """Rows at 1-based positions ``start``..``stop`` (inclusive) along ``order``.

    Positions come from a chunked running count, so the table is never
    numbered in one task.
    """
    numbered = row_position(df, order, out=position_col)
    return numbered.filter(F.col(position_col).between(start, stop))


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``, once each."""
    return left.join(right, on=on, how="left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right``.

    Unlike ``NOT IN``, a null key on the right side hides nothing.
    """
    return left.join(right, on=on, how="left_anti")
