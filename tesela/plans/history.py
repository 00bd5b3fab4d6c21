"""The catalogue at every moment: which state each change found and left.

Nothing is replayed one change at a time.  The stored products take part as
events that come first.  Running values per product then tell, for every event,
whether the product exists, the last value set for each field since it was last
deleted, and how stock and price have moved since they were last set.  These are
chunked scans, so a product with very many changes spreads over many tasks.

Prices are multiplied in the order of the changes, starting from the price that
was set, so that they equal those of a sequential replay to the last bit.  Only
the changes between two set prices of one product are in one task for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.operators.relational import once_per_key
from tesela.operators.scan import prefix_scans, with_chunks
from tesela.session import materialize
from tesela.sources.tables import read_table

TEXTS = ["name", "category", "brand", "active"]  # fields that are only ever replaced
FIELDS = [*TEXTS, "price", "stock"]


def states(products: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each stored product and each distinct change, with what it left.

    Columns: product_id, change_id, op (``stored`` for products), changed_at,
    ``at`` (the order of events), ``chunk``, ``existed`` (just before),
    ``exists`` (just after) and ``state`` with the fields' values after it.
    """
    stored = products.select("product_id", F.lit("stored").alias("op"), *FIELDS)
    given = once_per_key(changes, "change_id", ["product_id", "op", "changed_at", "amount", *FIELDS])
    events = given.unionByName(stored, allowMissingColumns=True).withColumn("at", F.struct("changed_at", "change_id", "product_id"))
    op = F.col("op")
    sets, deletes = op.isin("set", "stored"), op == "delete"

    def changed(field: str):
        """When a field gets a new value to start from: null after a delete."""
        return deletes | (op == "stored") | (sets & F.col(field).isNotNull())

    events = with_chunks(events, "at", "chunk").withColumns(
        {"_alive": F.when(sets | deletes, sets)}
        | {f"_new_{f}": F.when(changed(f), F.struct(F.col(f).alias("value"))) for f in TEXTS}
        | {f"_sets_{f}": changed(f).cast("int") for f in ("price", "stock")})
    chunk = F.col("chunk")
    known = prefix_scans(events, [("_alive", "last", "existed", False), ("_alive", "last", "exists", True)]
                         + [(f"_new_{f}", "last", f"_now_{f}", True) for f in TEXTS]
                         + [(f"_sets_{f}", "sum", f"_part_{f}", True) for f in ("price", "stock")],
                         "at", by=["product_id"], chunk=chunk)
    known = known.withColumns({"existed": F.coalesce("existed", F.lit(False)), "exists": F.coalesce("exists", F.lit(False))})

    # Since stock or price were last set: the value to start from, then what moves it.
    moves = lambda kind: (op == kind) & F.col("existed") & F.col("amount").isNotNull()
    known = known.withColumns({
        "_stock": F.when(sets, F.col("stock").cast("double")).when(moves("inc"), F.col("amount")),
        "_price": F.when(sets, F.col("price")).when(moves("mul"), F.col("amount"))})
    known = known.withColumn("_has_stock", F.col("_stock").isNotNull().cast("int"))
    known = prefix_scans(known, [("_stock", "sum", "_stock_now", True), ("_has_stock", "sum", "_stock_known", True)],
                         "at", by=["product_id", "_part_stock"], chunk=chunk)
    running = Window.partitionBy("product_id", "_part_price").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # A price that was never set counts as 0 once it is multiplied.
    factor = F.when(F.col("_price").isNull() & changed("price"), F.lit(0.0)).otherwise(F.col("_price"))
    known = known.withColumns({"_price_known": F.count("_price").over(running), "_product": F.product(factor).over(running)})
    price = F.when(F.col("_part_price") == 0, F.lit(0.0)).otherwise(F.col("_product"))
    state = F.struct(*[F.col(f"_now_{f}.value").alias(f) for f in TEXTS],
                     F.when(F.col("_price_known") > 0, price).alias("price"),
                     F.when(F.col("_stock_known") > 0, F.col("_stock_now").cast("bigint")).alias("stock"))
    return known.select("product_id", "change_id", "op", "changed_at", "at", "chunk", "existed", "exists", state.alias("state"))


def catalogue_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product, with the time span in which it held.

    Stored products begin as version 1 without a start.  Every change that
    finds its product, or creates it, ends the version before it; all but
    deletes begin the next one, even if no value differs.
    """
    found = states(*(read_table(spark, root, name) for name in ("products", "product_changes")))
    # Changes to products that do not exist are ignored.
    found = found.where(F.col("existed") | F.col("exists")).withColumns(
        {"_starts": F.col("exists").cast("int"), "_time": F.struct("changed_at")})
    spans = prefix_scans(found, [("_starts", "sum", "version", True), ("_time", "last", "_next", False, True)],
                         "at", by=["product_id"], chunk=F.col("chunk"))
    return spans.where("exists").select(
        "product_id", F.col("version").cast("int").alias("version"), F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"), *[F.col(f"state.{f}").alias(f) for f in
                                                       ("name", "category", "brand", "price", "stock", "active")])


def change_effects(products: DataFrame, changes: DataFrame) -> DataFrame:
    """For every change: did its product exist just before (matched), did it alter a stored
    value or remove the product (modified), did it create the product (upserted)."""
    found = materialize(states(products, changes))
    before = prefix_scans(found, [("state", "last", "before", False)], "at", by=["product_id"], chunk=F.col("chunk"))
    same = F.lit(True)
    for f in FIELDS:
        same = same & F.col(f"before.{f}").eqNullSafe(F.col(f"state.{f}"))
    return before.where("op != 'stored'").select(
        "change_id", "product_id", "op", F.col("existed").alias("matched"),
        (F.col("existed") & ((F.col("op") == "delete") | ~same)).alias("modified"),
        ((F.col("op") == "set") & ~F.col("existed")).alias("upserted"))


def catalogue_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched, modified and upserted counts per change kind."""
    effects = change_effects(*(read_table(spark, root, name) for name in ("products", "product_changes")))
    return effects.groupBy("op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("matched").alias("matched"),
        F.count_if("modified").alias("modified"), F.count_if("upserted").alias("upserted"))
