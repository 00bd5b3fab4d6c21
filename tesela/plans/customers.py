"""What shoppers do over time: recency, frequency and spend, and repeat business."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.numeric import exact_sum
from tesela.operators.relational import once_per_key
from tesela.operators.scan import prefix_scan
from tesela.session import materialize
from tesela.sources.tables import read_table


def counted_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of known shoppers that state a quantity, each once."""
    orders = read_table(spark, root, "purchase_orders").where(F.col("quantity").isNotNull())
    shoppers = read_table(spark, root, "shoppers").select("shopper_id")
    return once_per_key(orders, "order_id", ["shopper_id", "order_date", "total"]).join(shoppers, "shopper_id", "left_semi")


def score_limits(rows: DataFrame, measures: list[str], top: int) -> DataFrame:
    """The lowest value that gets each score above 1: measure, score and limit.

    With N rows and L of them below a value, its score is 1 + top * L / N
    without its fraction.  Values are counted first and then ranked by a chunked
    running count, so no task sorts a whole measure.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    counts = rows.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count("*").alias("n"))
    ranked = prefix_scan(counts, "n", "sum", "value", "lower", by=["measure"], inclusive=False)
    total = rows.agg(F.count("*")).scalar()
    score = F.floor((total + top * F.col("lower")) / total)
    reached = ranked.select("measure", "value", F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), score))).alias("score"),
                            score.alias("own")).where(F.col("own") >= F.col("score"))
    return reached.groupBy("measure", "score").agg(F.min("value").alias("limit"))


def shopper_rfm_scores(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Score every buying shopper from 1 to ``top`` on how recently, how often and for how much they ordered."""
    found = materialize(counted_orders(spark, root).groupBy("shopper_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"), F.round(exact_sum("total"), 2).alias("spend"))
        .withColumn("day", F.unix_date("last_order")))
    measures = ["day", "orders", "spend"]
    limits = score_limits(found, measures, top).agg(
        *[F.collect_list(F.when(F.col("measure") == m, F.col("limit"))).alias(f"_{m}") for m in measures])

    def score(measure: str) -> Column:
        return (F.size(F.filter(f"_{measure}", lambda limit: limit <= F.col(measure).cast("double"))) + 1).cast("int")

    # One row with at most top - 1 limits for each measure.
    return found.crossJoin(F.broadcast(limits)).select(
        "shopper_id", "last_order", "orders", "spend", score("day").alias("recency_score"),
        score("orders").alias("frequency_score"), score("spend").alias("spend_score"))


SHOPPER_RFM_SCORES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, order_date, total FROM purchase_orders
           WHERE quantity IS NOT NULL),
s AS (SELECT shopper_id, max(order_date) AS last_order, count(*) AS orders,
             round(sum(total::DECIMAL(38,10))::DOUBLE, 2) AS spend
      FROM o WHERE shopper_id IN (SELECT shopper_id FROM shoppers) GROUP BY shopper_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM s
"""


def shopper_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the shoppers who first ordered in a month, how many ordered again in each later month.

    Every month from the first to the last of any order has its row.
    """
    month = F.trunc("order_date", "month")
    active = materialize(counted_orders(spark, root).select("shopper_id", month.alias("month")).distinct())
    first = active.groupBy("shopper_id").agg(F.min("month").alias("cohort"))
    months = lambda since, until: F.round(F.months_between(until, since)).cast("int")
    returned = active.join(first, "shopper_id").groupBy("cohort", months(F.col("cohort"), F.col("month")).alias("months_after")).agg(
        F.count("*").alias("active"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("shoppers"))
    last = active.agg(F.max("month")).scalar()
    every = sizes.select("cohort", "shoppers", F.explode(F.sequence(F.lit(0), months(F.col("cohort"), last))).alias("months_after"))
    found = every.join(returned, ["cohort", "months_after"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    return found.select("cohort", "months_after", "shoppers", "active", (F.col("active") / F.col("shoppers")).alias("retention"))


SHOPPER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT shopper_id, date_trunc('month', order_date)::DATE AS m FROM purchase_orders
           WHERE quantity IS NOT NULL AND shopper_id IN (SELECT shopper_id FROM shoppers)),
f AS (SELECT shopper_id, min(m) AS cohort FROM a GROUP BY 1),
z AS (SELECT cohort, count(*) AS shoppers FROM f GROUP BY 1),
e AS (SELECT cohort, shoppers, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM a)) + 1))::INTEGER AS months_after FROM z),
r AS (SELECT cohort, date_diff('month', cohort, m) AS months_after, count(*) AS active FROM a JOIN f USING (shopper_id) GROUP BY 1, 2)
SELECT cohort, months_after, shoppers, coalesce(active, 0)::BIGINT AS active, coalesce(active, 0) / shoppers AS retention
FROM e LEFT JOIN r USING (cohort, months_after)
"""
