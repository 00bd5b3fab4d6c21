"""Running revenue and order counts per order month from the order-line stream.

Re-sent copies are dropped by streaming de-duplication on ``order_id``
(state kept in the checkpoint, so copies arriving after a restart are still
recognized).  Lines can arrive hundreds of days after their order date, so
the month totals are a streaming aggregation without a watermark on the
order date; its state is one row per month.  The complete table is
republished after every batch, updating months that late lines touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.numeric import exact_sum
from tesela.streaming.sources import table_stream
from tesela.streaming.versioned import VersionedTable


TOTALS_SCHEMA = "year INT, month INT, orders BIGINT, revenue DOUBLE"


def month_totals_stream(lines: DataFrame) -> DataFrame:
    orders = lines.dropDuplicates(["order_id"])
    return (orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), exact_sum("total").alias("revenue")))


def published_table(spark: SparkSession, out: str) -> DataFrame:
    """The table published after the latest batch; without rows before the first."""
    latest = VersionedTable(spark, out).latest()
    return latest if latest is not None else spark.createDataFrame([], TOTALS_SCHEMA)


def run_month_totals_stream(spark: SparkSession, source: str, checkpoint: str, out: str,
                            files_per_batch: int | None = None) -> None:
    totals = month_totals_stream(table_stream(spark, source, "purchase_orders", files_per_batch))

    published = VersionedTable(spark, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        published.write(batch, batch_id)

    q = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def order_month_totals_stream(spark: SparkSession, root: str, checkpoint: str | None = None,
                              out: str | None = None) -> DataFrame:
    """Month totals after streaming every order line."""
    from tesela.session import scratch_path
    checkpoint = checkpoint or scratch_path(spark, "month_totals_ckpt")
    out = out or scratch_path(spark, "month_totals")
    run_month_totals_stream(spark, root, checkpoint, out)
    return published_table(spark, out)


ORDER_MONTH_TOTALS_STREAM_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, order_date, total FROM purchase_orders)
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS orders,
       sum(total::DECIMAL(38,10))::DOUBLE AS revenue FROM o GROUP BY 1, 2
"""
