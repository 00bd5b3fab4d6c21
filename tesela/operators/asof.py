"""As-of lookups: the record that was valid at the time of each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesela.operators.scan import prefix_scan


def as_of(events: DataFrame, records: DataFrame, by: str, event_time: str, record_time: str, fields: Sequence[str],
          tie: str) -> DataFrame:
    """Add to each event the ``fields`` of the latest record of the same ``by``.

    Latest means the highest ``record_time`` that is not after ``event_time``,
    and among equal ones the highest ``tie``.  Events before the first record
    get nulls, and so do events whose ``by`` is null.

    Both inputs are put in one order of time and the records are carried
    forward in chunks, so neither a key with many events nor one with many
    records is gathered in one task, and no event meets more than one record.
    """
    names = events.columns
    order = lambda time, kind, rank: F.struct(F.col(time).alias("time"), F.lit(kind).alias("kind"), rank.alias("rank"))
    told = records.where(F.col(by).isNotNull()).select(
        F.col(by).alias("_by"), order(record_time, 0, F.col(tie).cast("bigint")).alias("_order"),
        F.struct(*fields).alias("_record"))
    # Events differ by their number, since the order must be unique.
    asked = events.select(F.col(by).alias("_by"), F.struct(*[F.col(c) for c in names]).alias("_event"), event_time).select(
        "_by", "_event", order(event_time, 1, F.monotonically_increasing_id()).alias("_order"))
    both = told.unionByName(asked, allowMissingColumns=True)
    carried = prefix_scan(both, "_record", "last", "_order", "_latest", by=["_by"])
    return carried.where(F.col("_event").isNotNull()).select("_event.*", *[F.col(f"_latest.{f}").alias(f) for f in fields])
