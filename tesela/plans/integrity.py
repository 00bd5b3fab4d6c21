"""Checks that every reference between the tables leads somewhere."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.sources.tables import read_table

# Column, and the table whose first column it refers to.
REFERENCES = {
    "purchase_orders.shopper_id": "shoppers",
    "purchase_orders.seller_id": "employees",
    "purchase_orders.product_id": "products",
    "loans.book_id": "books",
    "loans.student_id": "students",
    "task_ops.user_id": "students",
    "books.category_id": "categories",
}


def check_references(tables: dict[str, DataFrame], references: dict[str, str] = REFERENCES) -> DataFrame:
    """For each reference its total, null and dangling rows, and how many different values dangle.

    Rows of a table that are equal in its first column count once.  Each table
    is read once for all its references, and counted per value before anything
    is joined, so a value that most rows share costs no more than any other.
    """
    by_table = defaultdict(list)
    for reference in references:
        table, column = reference.split(".")
        by_table[table].append((reference, column))
    used = []
    for table, found in by_table.items():
        rows = tables[table]
        key = rows.columns[0]
        once = rows.select(key, *[c for _, c in found if c != key]).dropDuplicates([key])
        pairs = F.array(*[F.struct(F.lit(r).alias("reference"), F.col(c).cast("string").alias("value")) for r, c in found])
        used.append(once.select(F.inline(pairs)))
    values = used[0]
    for more in used[1:]:
        values = values.unionByName(more)
    values = values.groupBy("reference", "value").agg(F.count("*").alias("n"))

    # Keys of a table that several columns refer to are read once, and carry the names of these.
    targets = defaultdict(list)
    for reference, table in references.items():
        targets[table].append(reference)
    known = None
    for table, names in targets.items():
        key = tables[table].columns[0]
        own = tables[table].select(F.explode(F.array(*map(F.lit, names))).alias("reference"),
                                   F.col(key).cast("string").alias("value")).distinct().withColumn("known", F.lit(True))
        known = own if known is None else known.unionByName(own)

    missing, dangling = F.col("value").isNull(), F.col("value").isNotNull() & F.col("known").isNull()
    counts = values.join(known, ["reference", "value"], "left").groupBy("reference").agg(
        F.sum("n").alias("total_rows"), F.sum(F.when(missing, F.col("n"))).alias("null_rows"),
        F.sum(F.when(dangling, F.col("n"))).alias("dangling_rows"), F.count_if(dangling).alias("dangling_values"))
    session = values.sparkSession
    every = session.createDataFrame([(r,) for r in references], "reference string")
    return F.broadcast(every).join(counts, "reference", "left").select(
        "reference", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                       for c in ("total_rows", "null_rows", "dangling_rows", "dangling_values")])


def reference_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and dangling references between the shop, library and task tables."""
    names = {r.split(".")[0] for r in REFERENCES} | set(REFERENCES.values())
    return check_references({name: read_table(spark, root, name) for name in names})


_REFERENCE_SQL = """
SELECT '{table}.{column}' AS reference, count(*) AS total_rows, count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({column} NOT IN (SELECT k FROM t)) AS dangling_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT k FROM t)) AS dangling_values
FROM (SELECT DISTINCT ON ({key}) * FROM {table})"""

# The first columns of the referring tables.
_KEYS = {"purchase_orders": "order_id", "loans": "loan_id", "task_ops": "seq", "books": "book_id"}
_TARGET_KEYS = {"shoppers": "shopper_id", "employees": "emp_id", "products": "product_id", "books": "book_id",
                "students": "student_id", "categories": "category_id"}

REFERENCE_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (WITH t AS (SELECT {key} AS k FROM {target} WHERE {key} IS NOT NULL)".format(
        key=_TARGET_KEYS[target], target=target)
    + _REFERENCE_SQL.format(table=reference.split(".")[0], column=reference.split(".")[1], key=_KEYS[reference.split(".")[0]]) + ")"
    for reference, target in REFERENCES.items())
