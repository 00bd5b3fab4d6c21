"""The catalogue kept current from the change-feed stream.

Every micro-batch appends its new changes (those whose ``change_id`` is not
yet in the stored log) to a change log, then recomputes the snapshot only for
the products the batch touched, from the starting snapshot and that
product's whole logged history, in event-time order.  A change that arrives
late therefore lands in its event-time place.  Log, snapshot and touched sets
are written per batch id, so a re-run batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.plans.catalogue import PRODUCT_COLUMNS, distinct_changes, merge_changes
from tesela.streaming.sources import table_stream
from tesela.streaming.versioned import VersionedTable


def merge_batch(start: DataFrame, snapshot: DataFrame, log: DataFrame, batch: DataFrame
                ) -> tuple[DataFrame, DataFrame]:
    """Return (changes new in this batch, next snapshot)."""
    new = distinct_changes(batch).join(log.select("change_id"), "change_id", "left_anti")
    touched = new.select("product_id").distinct()
    history = log.unionByName(new).join(touched, "product_id", "left_semi")
    redone = merge_changes(start.join(touched, "product_id", "left_semi"), history)
    kept = snapshot.join(touched, "product_id", "left_anti")
    return new, kept.unionByName(redone.select(*PRODUCT_COLUMNS))


def run_catalogue_stream(spark: SparkSession, source: str, start: DataFrame, checkpoint: str, state: str,
                         files_per_batch: int | None = None) -> None:
    log_t = VersionedTable(spark, f"{state}/log")
    snap_t = VersionedTable(spark, f"{state}/snapshot")
    empty_log = distinct_changes(spark.createDataFrame([], table_stream_schema(spark)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev_snap = snap_t.latest_before(batch_id)
        snapshot = snap_t.read(prev_snap) if prev_snap is not None else start
        logged = [log_t.read(v) for v in log_t.versions() if v < batch_id]
        log = empty_log
        for part in logged:
            log = log.unionByName(part)
        new, nxt = merge_batch(start, snapshot, log, batch)
        log_t.write(new, batch_id)
        snap_t.write(nxt, batch_id)

    q = (table_stream(spark, source, "product_changes", files_per_batch).writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def table_stream_schema(spark: SparkSession):
    from tesela.sources.schemas import schema_of
    return schema_of("product_changes")


def current_catalogue(spark: SparkSession, state: str, start: DataFrame) -> DataFrame:
    latest = VersionedTable(spark, f"{state}/snapshot").latest()
    return start.select(*PRODUCT_COLUMNS) if latest is None else latest


def catalogue_changes_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                             state: str | None = None) -> DataFrame:
    """Catalogue snapshot after streaming the whole change feed."""
    from tesela.session import scratch_path
    from tesela.sources.tables import read_table
    checkpoint = checkpoint or scratch_path(spark, "catalogue_ckpt")
    state = state or scratch_path(spark, "catalogue_state")
    start = read_table(spark, root, "products").select(*PRODUCT_COLUMNS)
    run_catalogue_stream(spark, root, start, checkpoint, state)
    return current_catalogue(spark, state, start)
