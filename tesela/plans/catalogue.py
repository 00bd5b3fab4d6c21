"""Shop catalogue jobs: document loads, field updates, inserts and the
change-feed merge.

A catalogue snapshot is never changed in place: every job returns the next
snapshot, and jobs that persist one write it to a new folder.

The change feed (``product_changes``) holds ``set`` (update the given fields,
or create the product), ``inc`` (add to stock), ``mul`` (multiply price) and
``delete`` commands in event-time order ``(changed_at, change_id)``.  The
merge is not replayed one change at a time.  Per product, only the last
"segment" after the last delete matters, and within it:

* a field's value is the last non-null ``set`` value after the last delete,
  or the snapshot's value when the product was never deleted;
* stock is its last set value (or the snapshot's) plus every later ``inc``;
* price is its last set value (or the snapshot's) times every later ``mul``.

Each of these is an aggregation per product (combined map-side, so a busy
product does not load one task) plus a join back, which gives the same
snapshot as a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.dates import parse_loose_date
from tesela.functions.numeric import exact_mean
from tesela.operators.relational import once_per_key
from tesela.session import materialize, scratch_path
from tesela.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "stock", "brand", "tags", "added_on", "active"]
SET_FIELDS = ["name", "category", "brand", "price", "stock", "active"]


def _products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def _first_key(df: DataFrame, pred: Column, key: str) -> Column:
    """Smallest ``key`` among matching rows, as a scalar subquery (null when none)."""
    return df.where(pred).agg(F.min(key)).scalar()


# ---------------------------------------------------------------- simple updates

def catalogue_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category: products, mean and top price, total stock and names by product id."""
    names = F.transform(F.array_sort(F.collect_list(F.struct("product_id", "name"))), lambda s: s["name"])
    return (_products(spark, root).groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"), exact_mean("price").alias("avg_price"),
                 F.max("price").alias("max_price"), F.sum("stock").alias("total_stock"), names.alias("names"))
            .orderBy(F.desc("products"), F.asc("category")))


CATALOGUE_CATEGORY_SUMMARY_SQL = """
SELECT category, count(*) AS products, sum(price::DECIMAL(38,10))::DOUBLE / count(price) AS avg_price,
       max(price) AS max_price, sum(stock) AS total_stock, list(name ORDER BY product_id) AS names
FROM products GROUP BY category ORDER BY products DESC, category
"""


def catalogue_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its catalogue product's name, category and brand."""
    orders = once_per_key(read_table(spark, root, "purchase_orders"), "order_id",
                          ["shopper_id", "product_id", "quantity", "total"])
    products = _products(spark, root).select("product_id", F.col("name").alias("product_name"),
                                             "category", "brand")
    return (orders.join(products, "product_id")
            .select("order_id", "shopper_id", "product_name", "category", "brand", "quantity", "total"))


CATALOGUE_SALE_DETAIL_SQL = """
SELECT o.order_id, o.shopper_id, p.name AS product_name, p.category, p.brand, o.quantity, o.total
FROM (SELECT DISTINCT ON (order_id) * FROM purchase_orders) o JOIN products p USING (product_id)
"""


def catalogue_restock(spark: SparkSession, root: str, threshold: int = 10, amount: int = 20) -> DataFrame:
    """Add ``amount`` to the stock of products with stock below ``threshold``."""
    s = F.col("stock")
    return _products(spark, root).select(
        "product_id", F.when(s < threshold, s + F.lit(amount)).otherwise(s).alias("stock"))


CATALOGUE_RESTOCK_SQL = """
SELECT product_id, CASE WHEN stock < 10 THEN stock + 20 ELSE stock END AS stock FROM products
"""


def catalogue_reprice_brand(spark: SparkSession, root: str, brand: str = "Norvik", factor: float = 0.9) -> DataFrame:
    """Multiply the price of one brand's products by ``factor`` (a missing price counts as 0)."""
    p = F.col("price")
    return _products(spark, root).select(
        "product_id", F.when(F.col("brand") == F.lit(brand), F.coalesce(p, F.lit(0.0)) * F.lit(factor))
        .otherwise(p).alias("price"))


CATALOGUE_REPRICE_BRAND_SQL = """
SELECT product_id, CASE WHEN brand = 'Norvik' THEN coalesce(price, 0.0) * 0.9 ELSE price END AS price FROM products
"""


def catalogue_inactive_restock(spark: SparkSession, root: str, stock_value: int = 10) -> DataFrame:
    """Set the stock of inactive products to ``stock_value``; they stay inactive."""
    return _products(spark, root).select(
        "product_id", F.when(~F.col("active"), F.lit(stock_value).cast("bigint")).otherwise(F.col("stock"))
        .alias("stock"), "active")


CATALOGUE_INACTIVE_RESTOCK_SQL = """
SELECT product_id, CASE WHEN NOT active THEN 10 ELSE stock END AS stock, active FROM products
"""


def catalogue_update_first(spark: SparkSession, root: str, name: str | None = None,
                           stock_value: int = 13) -> DataFrame:
    """Set the stock of the first product (smallest id) named ``name``; at most one row changes.

    Without ``name``, the name of the product with the smallest id is used.
    """
    p = _products(spark, root)
    wanted = F.lit(name) if name is not None else p.agg(F.min_by("name", "product_id")).scalar()
    target = _first_key(p, F.col("name") == wanted, "product_id")
    return p.select("product_id", "name", F.when(F.col("product_id") == target, F.lit(stock_value).cast("bigint"))
                    .otherwise(F.col("stock")).alias("stock"))


CATALOGUE_UPDATE_FIRST_SQL = """
WITH t AS (SELECT min(product_id) AS id FROM products WHERE name = (SELECT min_by(name, product_id) FROM products))
SELECT product_id, name, CASE WHEN product_id = (SELECT id FROM t) THEN 13 ELSE stock END AS stock FROM products
"""


def catalogue_delete_first(spark: SparkSession, root: str, category: str = "audio") -> DataFrame:
    """Remove the first product (smallest id) of ``category``; at most one row goes."""
    p = _products(spark, root)
    target = _first_key(p, F.col("category") == F.lit(category), "product_id")
    return p.where(F.coalesce(F.col("product_id") != target, F.lit(True))).select("product_id")


CATALOGUE_DELETE_FIRST_SQL = """
SELECT product_id FROM products
WHERE product_id IS DISTINCT FROM (SELECT min(product_id) FROM products WHERE category = 'audio')
"""


def catalogue_parse_added_on(spark: SparkSession, root: str) -> DataFrame:
    """The free-form ``added_on`` text as a date (null when not a valid date)."""
    return _products(spark, root).select("product_id", parse_loose_date("added_on").alias("added_date"))


CATALOGUE_PARSE_ADDED_ON_SQL = """
SELECT product_id, CASE WHEN regexp_full_match(added_on, '\\d{4}-\\d{1,2}-\\d{1,2}')
  THEN try_strptime(added_on, '%Y-%m-%d')::DATE END AS added_date FROM products
"""


# ---------------------------------------------------------------- inserts

def insert_documents(snapshot: DataFrame, batch: DataFrame, key: str = "product_id"
                     ) -> tuple[DataFrame, DataFrame]:
    """Append a batch of new documents to a snapshot.

    A document is rejected when its key already exists in the snapshot or
    occurs more than once in the batch (all copies are rejected).  Returns
    ``(next_snapshot, conflicts)``; conflicts has ``key`` and ``reason``.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    existing = snapshot.select(key).withColumn("_exists", F.lit(True))
    decision = (counts.join(existing, key, "left")
               .withColumn("reason", F.when(F.col("_exists"), F.lit("key exists"))
                           .when(F.col("_copies") > 1, F.lit("key repeated in batch"))))
    accepted = batch.join(decision.where(F.col("reason").isNull()).select(key), key, "left_semi")
    conflicts = decision.where(F.col("reason").isNotNull()).select(key, "reason")
    return snapshot.unionByName(accepted, allowMissingColumns=True), conflicts


def set_changes_as_documents(changes: DataFrame) -> DataFrame:
    """One catalogue document per distinct ``set`` change (tags and added_on empty)."""
    sets = once_per_key(changes.where(F.col("op") == "set"), "change_id",
                        ["product_id", "name", "category", "brand", "price", "stock", "active"])
    return sets.drop("change_id")


def catalogue_insert_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert the feed's ``set`` documents as new products, rejecting existing
    or repeated keys; writes the next snapshot and a conflict report."""
    batch = set_changes_as_documents(read_table(spark, root, "product_changes"))
    nxt, conflicts = insert_documents(_products(spark, root), batch)
    out = out or scratch_path(spark, "catalogue_insert_rows")
    conflicts.write.parquet(f"{out}/conflicts")
    nxt.select(*PRODUCT_COLUMNS).write.parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


CATALOGUE_INSERT_ROWS_SQL = """
WITH b AS (SELECT DISTINCT ON (change_id) product_id, name, category, brand, price, stock, active
           FROM product_changes WHERE op = 'set'),
ok AS (SELECT product_id FROM b GROUP BY product_id HAVING count(*) = 1
       AND product_id NOT IN (SELECT product_id FROM products))
SELECT product_id, name, category, price, stock, brand, tags, added_on, active FROM products
UNION ALL
SELECT product_id, name, category, price, stock, brand, NULL::VARCHAR[], NULL::VARCHAR, active
FROM b WHERE product_id IN (SELECT product_id FROM ok)
"""


def upsert_documents(snapshot: DataFrame, batch: DataFrame, on_insert: dict[str, Column],
                     key: str = "product_id") -> DataFrame:
    """Update the documents that exist and insert the others.

    ``batch`` holds one row per key; its non-null fields replace stored ones.
    ``on_insert`` gives fields that only new documents get, as expressions over
    the batch's columns.
    """
    fields = [c for c in batch.columns if c in snapshot.columns and c != key]
    new = batch.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_new_{c}") for c in fields],
                       *[value.alias(f"_insert_{c}") for c, value in on_insert.items()])
    stored = snapshot.withColumn("_stored", F.lit(True))
    both = stored.join(new, stored[key] == F.col("_key"), "full_outer")
    values = {c: F.col(c) for c in snapshot.columns}
    values[key] = F.coalesce(key, "_key")
    values |= {c: F.coalesce(f"_new_{c}", c) for c in fields}
    values |= {c: F.when(F.col("_stored"), values[c]).otherwise(F.col(f"_insert_{c}")) for c in on_insert}
    return both.select(*[value.alias(c) for c, value in values.items()])


def catalogue_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after the latest ``set`` change of each product.

    Products that did not exist start without tags, and with the day of the
    change as the day they were added.
    """
    sets = read_table(spark, root, "product_changes").where(F.col("op") == "set")
    latest = sets.groupBy("product_id").agg(
        F.max_by(F.struct("changed_at", *SET_FIELDS), F.struct("changed_at", "change_id")).alias("_last"))
    return upsert_documents(_products(spark, root), latest.select("product_id", "_last.*"), {
        "tags": F.array().cast("array<string>"), "added_on": F.date_format("changed_at", "yyyy-MM-dd")})


CATALOGUE_UPSERT_SQL = """
WITH s AS (SELECT DISTINCT ON (product_id) * FROM product_changes WHERE op = 'set'
           ORDER BY product_id, changed_at DESC NULLS LAST, change_id DESC NULLS LAST),
p AS (SELECT *, true AS stored FROM products)
SELECT coalesce(p.product_id, s.product_id) AS product_id, coalesce(s.name, p.name) AS name,
       coalesce(s.category, p.category) AS category, coalesce(s.price, p.price) AS price,
       coalesce(s.stock, p.stock) AS stock, coalesce(s.brand, p.brand) AS brand,
       CASE WHEN stored THEN p.tags ELSE []::VARCHAR[] END AS tags,
       CASE WHEN stored THEN p.added_on ELSE strftime(s.changed_at, '%Y-%m-%d') END AS added_on,
       coalesce(s.active, p.active) AS active
FROM p FULL JOIN s ON p.product_id = s.product_id
"""


# ---------------------------------------------------------------- change feed

def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id, with its event-time order key ``ord``."""
    return (once_per_key(changes, "change_id")
            .withColumn("ord", F.struct("changed_at", "change_id")))


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalogue after applying every change in event-time order.

    ``changes`` must hold one row per change with an ``ord`` column (see
    :func:`distinct_changes`).  Three aggregations per product replace a
    sequential replay; see the module notes.
    """
    op = F.col("op")
    is_set, is_del = op == "set", op == "delete"
    life = F.when(is_set | is_del, F.col("ord"))
    last_vals = []
    for f in SET_FIELDS:
        given = F.when(is_set & F.col(f).isNotNull(), F.col("ord"))
        last_vals += [F.max(given).alias(f"{f}_ord"), F.max_by(F.col(f), given).alias(f"{f}_set")]
    s1 = changes.groupBy("product_id").agg(
        F.max(F.when(is_del, F.col("ord"))).alias("del_ord"),
        F.max_by(is_set, life).alias("life_is_set"),
        *last_vals)

    # first set after the last delete: the moment a deleted or new product is created
    created = (changes.where(is_set).join(s1.select("product_id", "del_ord"), "product_id")
               .where(F.col("del_ord").isNull() | (F.col("ord") > F.col("del_ord")))
               .groupBy("product_id").agg(F.min("ord").alias("created_ord")))

    init = snapshot.select(*[F.col(c).alias(f"init_{c}") if c != "product_id" else F.col(c)
                             for c in PRODUCT_COLUMNS]).withColumn("init_exists", F.lit(True))
    state = (s1.join(created, "product_id", "left").join(init, "product_id", "full_outer")
             .withColumn("init_exists", F.coalesce("init_exists", F.lit(False))))
    seg_existing = F.col("del_ord").isNull() & F.col("init_exists")
    values = {}
    for f in SET_FIELDS:
        in_seg = F.col(f"{f}_ord").isNotNull() & (F.col("del_ord").isNull() | (F.col(f"{f}_ord") > F.col("del_ord")))
        values[f] = F.when(in_seg, F.col(f"{f}_set")).when(seg_existing, F.col(f"init_{f}"))
        values[f"{f}_since"] = F.when(in_seg, F.col(f"{f}_ord")).when(~seg_existing, F.col("created_ord"))
    state = state.withColumns(values).withColumn(
        "exists", F.coalesce(F.col("life_is_set"), F.col("init_exists")))

    # increments and multipliers after the last stock / price base point
    bounds = state.select("product_id", "stock_since", "price_since", seg_existing.alias("seg_existing"))
    # an inc or mul without an amount carries nothing to apply
    adj = changes.where(op.isin("inc", "mul") & F.col("amount").isNotNull()).join(bounds, "product_id")

    def after(since: str) -> Column:
        return (F.col(since).isNull() & F.col("seg_existing")) | (F.col("ord") > F.col(since))

    incs = (op == "inc") & after("stock_since")
    muls = (op == "mul") & after("price_since")
    moves = adj.where(incs | muls).groupBy("product_id").agg(
        F.sum(F.when(incs, F.col("amount"))).alias("inc_sum"), F.count(F.when(incs, 1)).alias("inc_n"),
        F.product(F.when(muls, F.col("amount"))).alias("mul_prod"), F.count(F.when(muls, 1)).alias("mul_n"))

    final = state.where(F.col("exists")).join(moves, "product_id", "left")
    stock = F.when(F.col("inc_n") > 0, (F.coalesce(F.col("stock").cast("double"), F.lit(0.0)) + F.col("inc_sum"))
                   .cast("bigint")).otherwise(F.col("stock"))
    price = F.when(F.col("mul_n") > 0, F.coalesce(F.col("price"), F.lit(0.0)) * F.col("mul_prod")).otherwise(
        F.col("price"))
    return final.select(
        "product_id", "name", "category", price.alias("price"), stock.alias("stock"), "brand",
        F.when(seg_existing, F.col("init_tags")).alias("tags"),
        F.when(seg_existing, F.col("init_added_on")).alias("added_on"), "active")


def catalogue_apply_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the catalogue and write the next snapshot to a new folder."""
    # the de-duplicated feed is read by four branches of the merge; shuffle it once
    changes = materialize(distinct_changes(read_table(spark, root, "product_changes")))
    nxt = merge_changes(_products(spark, root), changes)
    out = out or scratch_path(spark, "catalogue_snapshot")
    nxt.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
