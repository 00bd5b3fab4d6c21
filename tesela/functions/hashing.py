"""Repeatable pseudo-random numbers derived from keys.

``rand(seed)`` depends on how rows are partitioned; these depend only on the
seed, a salt (such as a column name) and the row's key, so reruns and any
partitioning give the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A double in [0, 1) determined by ``seed``, ``salt`` and ``keys``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def key_hash(seed: int, *keys: Column) -> Column:
    """A bigint hash of ``keys`` for seeded orderings (exact sampling)."""
    return F.xxhash64(F.lit(int(seed)), *keys)
