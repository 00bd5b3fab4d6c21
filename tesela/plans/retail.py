"""Shop jobs over order lines (``purchase_orders``), shoppers and staff.

Order lines may be re-sent: rows with equal ``order_id`` are copies and count
once, so every job first keeps one row per order, projecting only the columns
it needs so the de-duplicating shuffle stays narrow.  Shopper 1 is a shared
checkout account holding a tenth of all orders; jobs that group orders by
shopper aggregate map-side before any join, so that key collapses to a single
row before it meets the shopper table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.dates import day_month_year_text, year_month_text
from tesela.functions.numeric import exact_mean, exact_sum, floor_double, round_half_even
from tesela.functions.text import canonical_text, canonical, first_word, nfc, with_canonical
from tesela.operators import aggregates, cleaning, relational
from tesela.operators.relational import once_per_key, top_k, top_n_per_group
from tesela.operators.scan import forward_fill
from tesela.session import materialize
from tesela.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "shopper_id", "seller_id", "product_id", "product", "category",
                 "quantity", "unit_price", "discount", "region", "status", "order_date", "total",
                 "ingested_at"]
NUMERIC_ORDER_COLUMNS = ["quantity", "unit_price", "discount", "total"]


def _orders(spark: SparkSession, root: str, *cols: str, where: str = "true") -> DataFrame:
    """One row per order with the given columns.

    Copies are equal, so ``where`` applies to the lines before copies are
    removed; there it reaches the scan.
    """
    return once_per_key(read_table(spark, root, "purchase_orders").where(where), "order_id", cols)


def _shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")


def _shopper_cities(spark: SparkSession, root: str) -> DataFrame:
    """``shopper_id, city`` with the city in canonical form."""
    shoppers = _shoppers(spark, root).select("shopper_id", F.col("city").alias("_raw_city"))
    return with_canonical(shoppers, "_raw_city", "city").select("shopper_id", "city")


# ---------------------------------------------------------------- rankings

def top_product_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Best-selling product of each shopper city, by units; ties to the smaller id."""
    orders = _orders(spark, root, "shopper_id", "product_id", "quantity", where="quantity IS NOT NULL")
    per_shopper = orders.groupBy("shopper_id", "product_id").agg(F.sum("quantity").alias("units"))
    cities = _shopper_cities(spark, root)
    per_city = (per_shopper.join(cities, "shopper_id")
                .groupBy("city", "product_id").agg(F.sum("units").alias("units")))
    best = top_n_per_group(per_city, ["city"], [F.desc("units"), F.asc("product_id")], 1)
    return best.select("city", "product_id", "units")


TOP_PRODUCT_PER_CITY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, product_id, quantity FROM purchase_orders),
s AS (SELECT shopper_id, lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))) AS city FROM shoppers),
t AS (SELECT s.city, o.product_id, sum(o.quantity) AS units FROM o JOIN s USING (shopper_id)
      WHERE o.quantity IS NOT NULL GROUP BY 1, 2)
SELECT city, product_id, units FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY units DESC, product_id) AS rn FROM t) WHERE rn = 1
"""


def top_product_by_units(spark: SparkSession, root: str) -> DataFrame:
    """The product with the most units ordered; ties to the smaller id."""
    units = (_orders(spark, root, "product_id", "quantity")
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    return top_k(units, [F.desc_nulls_last("units"), F.asc("product_id")], 1, rank_col=None)


TOP_PRODUCT_BY_UNITS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, product_id, quantity FROM purchase_orders)
SELECT product_id, sum(quantity) AS units FROM o GROUP BY product_id
ORDER BY units DESC NULLS LAST, product_id LIMIT 1
"""


def seller_revenue_top3(spark: SparkSession, root: str) -> DataFrame:
    """The three sellers with the most revenue, named from the staff roster."""
    revenue = (_orders(spark, root, "seller_id", "total", where="seller_id IS NOT NULL")
               .groupBy("seller_id").agg(exact_sum("total").alias("revenue")))
    top = materialize(top_k(revenue, [F.desc("revenue"), F.asc("seller_id")], 3))
    staff = read_table(spark, root, "employees").select(
        F.col("emp_id").alias("seller_id"), "first_name", "last_name")
    # Both joins broadcast no more than the three sellers of the list.
    named = staff.join(F.broadcast(top.select("seller_id")), "seller_id", "left_semi")
    return (top.join(F.broadcast(named), "seller_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "seller_id", "first_name", "last_name", "revenue"))


SELLER_REVENUE_TOP3_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, seller_id, total FROM purchase_orders WHERE seller_id IS NOT NULL),
r AS (SELECT seller_id, sum(total::DECIMAL(38,10))::DOUBLE AS revenue FROM o GROUP BY seller_id),
t AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id) AS rank FROM r)
SELECT t.rank::INTEGER AS rank, t.seller_id, e.first_name, e.last_name, t.revenue
FROM t LEFT JOIN employees e ON e.emp_id = t.seller_id WHERE t.rank <= 3
"""


def top_two_products_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """The two highest-revenue products of each customer segment, with units."""
    orders = _orders(spark, root, "shopper_id", "product_id", "quantity", "total", where="quantity IS NOT NULL")
    per_shopper = orders.groupBy("shopper_id", "product_id").agg(
        exact_sum("total").alias("revenue"), F.sum("quantity").alias("units"))
    segments = _shoppers(spark, root).select("shopper_id", "segment")
    per_segment = (per_shopper.join(segments, "shopper_id")
                   .groupBy("segment", "product_id")
                   .agg(exact_sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    top = top_n_per_group(per_segment, ["segment"], [F.desc("revenue"), F.asc("product_id")], 2)
    return top.select("segment", F.col("rank").cast("int").alias("rank"), "product_id", "revenue", "units")


TOP_TWO_PRODUCTS_PER_SEGMENT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, product_id, quantity, total FROM purchase_orders),
t AS (SELECT s.segment, o.product_id, sum(o.total::DECIMAL(38,10))::DOUBLE AS revenue, sum(o.quantity) AS units
      FROM o JOIN shoppers s USING (shopper_id) WHERE o.quantity IS NOT NULL GROUP BY 1, 2)
SELECT segment, rank::INTEGER AS rank, product_id, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_id) AS rank FROM t)
WHERE rank <= 2
"""


def segment_spend_ranking(spark: SparkSession, root: str, segment: str = "Premium") -> DataFrame:
    """Shoppers of one segment ranked by total spend (orders with a quantity)."""
    spend = (_orders(spark, root, "shopper_id", "total", where="quantity IS NOT NULL")
             .groupBy("shopper_id").agg(exact_sum("total").alias("total_spend")))
    members = _shoppers(spark, root).where(F.col("segment") == F.lit(segment)).select("shopper_id")
    return (relational.semi_join(spend, members, "shopper_id")
            .orderBy(F.desc("total_spend"), F.asc("shopper_id")))


SEGMENT_SPEND_RANKING_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, quantity, total FROM purchase_orders)
SELECT o.shopper_id, sum(o.total::DECIMAL(38,10))::DOUBLE AS total_spend
FROM o JOIN shoppers s USING (shopper_id)
WHERE o.quantity IS NOT NULL AND s.segment = 'Premium'
GROUP BY o.shopper_id ORDER BY total_spend DESC, o.shopper_id
"""


# ---------------------------------------------------------------- summaries

def order_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and mean order value per product category (null is a group)."""
    return (_orders(spark, root, "category", "total").groupBy("category")
            .agg(F.count(F.lit(1)).alias("num_orders"), exact_sum("total").alias("total_sold"),
                 exact_mean("total").alias("avg_sale")))


ORDER_CATEGORY_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, category, total FROM purchase_orders)
SELECT category, count(*) AS num_orders, sum(total::DECIMAL(38,10))::DOUBLE AS total_sold,
       sum(total::DECIMAL(38,10))::DOUBLE / count(total) AS avg_sale
FROM o GROUP BY category
"""


def order_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and mean discount per region (null is a group)."""
    return (_orders(spark, root, "region", "total", "discount").groupBy("region")
            .agg(F.count(F.lit(1)).alias("num_orders"), exact_sum("total").alias("total_sold"),
                 F.avg("discount").alias("avg_discount")))


ORDER_REGION_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, region, total, discount FROM purchase_orders)
SELECT region, count(*) AS num_orders, sum(total::DECIMAL(38,10))::DOUBLE AS total_sold,
       avg(discount) AS avg_discount
FROM o GROUP BY region
"""


def order_global_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table totals: orders, revenue, mean order value, units."""
    agg = _orders(spark, root, "total", "quantity").agg(
        F.count(F.lit(1)).alias("total_orders"), exact_sum("total").alias("revenue"),
        F.sum("quantity").alias("units"))
    return agg.select("total_orders", "revenue",
                      (F.col("revenue") / F.col("total_orders")).alias("avg_total"), "units")


ORDER_GLOBAL_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, total, quantity FROM purchase_orders)
SELECT count(*) AS total_orders, sum(total::DECIMAL(38,10))::DOUBLE AS revenue,
       sum(total::DECIMAL(38,10))::DOUBLE / count(*) AS avg_total, sum(quantity) AS units
FROM o
"""


def region_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per (region, product); a null region is its own value."""
    return (_orders(spark, root, "region", "product_id", "quantity", "total")
            .groupBy("region", "product_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("units"), exact_sum("total").alias("revenue")))


REGION_PRODUCT_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, region, product_id, quantity, total FROM purchase_orders)
SELECT region, product_id, coalesce(sum(quantity), 0.0) AS units,
       sum(total::DECIMAL(38,10))::DOUBLE AS revenue
FROM o GROUP BY region, product_id
"""


def monthly_order_totals(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Revenue per month of ``year``, counting only orders that state a quantity.

    The year is a date range, so Parquet row groups outside it are skipped.
    """
    po = read_table(spark, root, "purchase_orders")
    in_year = po.where((F.col("order_date") >= F.lit(f"{year}-01-01").cast("date"))
                       & (F.col("order_date") < F.lit(f"{year + 1}-01-01").cast("date"))
                       & F.col("quantity").isNotNull())
    orders = once_per_key(in_year, "order_id", ["order_date", "total"])
    return (orders.groupBy(F.month("order_date").alias("month"))
            .agg(exact_sum("total").alias("total")))


MONTHLY_ORDER_TOTALS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, order_date, quantity, total FROM purchase_orders)
SELECT month(order_date)::INTEGER AS month, sum(total::DECIMAL(38,10))::DOUBLE AS total
FROM o WHERE year(order_date) = 2023 AND quantity IS NOT NULL GROUP BY 1
"""


def order_total_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, exact median and population standard deviation of order totals."""
    orders = _orders(spark, root, "total")
    median = aggregates.exact_quantiles(orders, "total", [0.5]).scalar()
    return (orders.agg(exact_mean("total").alias("mean"), F.stddev_pop("total").alias("stddev_pop"))
            .select("mean", median.alias("median"), "stddev_pop"))


ORDER_TOTAL_STATS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, total FROM purchase_orders)
SELECT sum(total::DECIMAL(38,10))::DOUBLE / count(total) AS mean, quantile_cont(total, 0.5) AS median,
       stddev_pop(total) AS stddev_pop FROM o
"""


def order_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of the
    numeric order columns."""
    return aggregates.describe_quartiles(_orders(spark, root, *NUMERIC_ORDER_COLUMNS), NUMERIC_ORDER_COLUMNS)


ORDER_QUARTILES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchase_orders),
u AS (UNPIVOT o ON quantity, unit_price, discount, total INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM u GROUP BY column_name
"""


def order_quartiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles for very large inputs (rank error about n/accuracy)."""
    return aggregates.approx_quartiles(_orders(spark, root, *NUMERIC_ORDER_COLUMNS),
                                       NUMERIC_ORDER_COLUMNS, accuracy)


# ---------------------------------------------------------------- profiles

def order_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the order lines as loaded (copies included)."""
    return aggregates.null_counts(read_table(spark, root, "purchase_orders"))


ORDER_NULL_COUNTS_SQL = """
SELECT 'order_id' AS column_name, count(*) - count(order_id) AS nulls FROM purchase_orders
UNION ALL SELECT 'shopper_id' AS column_name, count(*) - count(shopper_id) AS nulls FROM purchase_orders
UNION ALL SELECT 'seller_id' AS column_name, count(*) - count(seller_id) AS nulls FROM purchase_orders
UNION ALL SELECT 'product_id' AS column_name, count(*) - count(product_id) AS nulls FROM purchase_orders
UNION ALL SELECT 'product' AS column_name, count(*) - count(product) AS nulls FROM purchase_orders
UNION ALL SELECT 'category' AS column_name, count(*) - count(category) AS nulls FROM purchase_orders
UNION ALL SELECT 'quantity' AS column_name, count(*) - count(quantity) AS nulls FROM purchase_orders
UNION ALL SELECT 'unit_price' AS column_name, count(*) - count(unit_price) AS nulls FROM purchase_orders
UNION ALL SELECT 'discount' AS column_name, count(*) - count(discount) AS nulls FROM purchase_orders
UNION ALL SELECT 'region' AS column_name, count(*) - count(region) AS nulls FROM purchase_orders
UNION ALL SELECT 'status' AS column_name, count(*) - count(status) AS nulls FROM purchase_orders
UNION ALL SELECT 'order_date' AS column_name, count(*) - count(order_date) AS nulls FROM purchase_orders
UNION ALL SELECT 'total' AS column_name, count(*) - count(total) AS nulls FROM purchase_orders
UNION ALL SELECT 'ingested_at' AS column_name, count(*) - count(ingested_at) AS nulls FROM purchase_orders
"""


def order_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column-by-column shape and type profile of the order lines as loaded."""
    return aggregates.table_profile(read_table(spark, root, "purchase_orders"))


ORDER_PROFILE_SQL = """
WITH c AS (SELECT count(*) AS n FROM purchase_orders)
SELECT column_name, position::INTEGER AS position, data_type, (SELECT n FROM c) AS rows, non_null,
       (SELECT n FROM c) * 14 AS cells
FROM (VALUES
  ('order_id', 1, 'bigint', (SELECT count(order_id) FROM purchase_orders)),
  ('shopper_id', 2, 'bigint', (SELECT count(shopper_id) FROM purchase_orders)),
  ('seller_id', 3, 'bigint', (SELECT count(seller_id) FROM purchase_orders)),
  ('product_id', 4, 'bigint', (SELECT count(product_id) FROM purchase_orders)),
  ('product', 5, 'string', (SELECT count(product) FROM purchase_orders)),
  ('category', 6, 'string', (SELECT count(category) FROM purchase_orders)),
  ('quantity', 7, 'double', (SELECT count(quantity) FROM purchase_orders)),
  ('unit_price', 8, 'double', (SELECT count(unit_price) FROM purchase_orders)),
  ('discount', 9, 'double', (SELECT count(discount) FROM purchase_orders)),
  ('region', 10, 'string', (SELECT count(region) FROM purchase_orders)),
  ('status', 11, 'string', (SELECT count(status) FROM purchase_orders)),
  ('order_date', 12, 'date', (SELECT count(order_date) FROM purchase_orders)),
  ('total', 13, 'double', (SELECT count(total) FROM purchase_orders)),
  ('ingested_at', 14, 'timestamp_ntz', (SELECT count(ingested_at) FROM purchase_orders))
) AS t(column_name, position, data_type, non_null)
"""


def order_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by two or more loaded rows, and whether those rows are identical."""
    return aggregates.duplicate_keys(read_table(spark, root, "purchase_orders"), "order_id")


ORDER_DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS copies, count(DISTINCT purchase_orders) = 1 AS identical
FROM purchase_orders GROUP BY order_id HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- filters and row views

def orders_in_date_range(spark: SparkSession, root: str, start: str = "2023-03-01",
                         end: str = "2023-03-31") -> DataFrame:
    """Orders placed from ``start`` to ``end``, both included (pushed to the scan)."""
    po = read_table(spark, root, "purchase_orders").where(
        F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return once_per_key(po, "order_id", ["order_date", "shopper_id", "total"])


ORDERS_IN_DATE_RANGE_SQL = """
SELECT DISTINCT ON (order_id) order_id, order_date, shopper_id, total FROM purchase_orders
WHERE order_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
"""


def orders_without_shopper(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose shopper_id is null (unknown ids are not included)."""
    po = read_table(spark, root, "purchase_orders").where(F.col("shopper_id").isNull())
    return once_per_key(po, "order_id", ["order_date", "total"])


ORDERS_WITHOUT_SHOPPER_SQL = """
SELECT DISTINCT ON (order_id) order_id, order_date, total FROM purchase_orders WHERE shopper_id IS NULL
"""


def order_mask_cells(spark: SparkSession, root: str, status: str = "Enviado",
                     region: str = "Norte") -> DataFrame:
    """Every order, with status and region blanked where they differ from the expected values."""
    return relational.mask_cells(_orders(spark, root, "status", "region"), {"status": status, "region": region})


ORDER_MASK_CELLS_SQL = """
SELECT DISTINCT ON (order_id) order_id,
  CASE WHEN status = 'Enviado' THEN status END AS status,
  CASE WHEN region = 'Norte' THEN region END AS region
FROM purchase_orders
"""


def order_position_slice(spark: SparkSession, root: str, start: int = 1001, stop: int = 1010) -> DataFrame:
    """Orders at positions ``start``..``stop`` in order-id order (head and tail are special cases)."""
    numbered = relational.slice_positions(_orders(spark, root, "total"), "order_id", start, stop)
    return numbered.select(F.col("position").cast("bigint").alias("position"), "order_id", "total")


ORDER_POSITION_SLICE_SQL = """
SELECT position, order_id, total FROM (
  SELECT row_number() OVER (ORDER BY order_id) AS position, order_id, total
  FROM (SELECT DISTINCT ON (order_id) order_id, total FROM purchase_orders))
WHERE position BETWEEN 1001 AND 1010
"""


def order_tail(spark: SparkSession, root: str, n: int) -> DataFrame:
    """The ``n`` orders with the highest ids, all columns, in id order."""
    orders = read_table(spark, root, "purchase_orders")
    last = orders.select("order_id").distinct().orderBy(F.desc("order_id")).limit(n)
    return once_per_key(orders.join(last, "order_id", "left_semi"), "order_id").select(*orders.columns).orderBy("order_id")


ORDER_TAIL_SQL = """
SELECT DISTINCT ON (order_id) * FROM purchase_orders
WHERE order_id IN (SELECT DISTINCT order_id FROM purchase_orders ORDER BY order_id DESC LIMIT 2)
"""


def order_sample_exact(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct orders, repeatable for ``seed``."""
    return relational.sample_exact(_orders(spark, root, "total"), "order_id", n, seed)


def order_dates_formatted(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, 'yyyy-MM' and 'dd/MM/yyyy' of each order's date."""
    return _orders(spark, root, "order_date").select(
        "order_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        year_month_text("order_date").alias("year_month"), day_month_year_text("order_date").alias("day_text"))


ORDER_DATES_FORMATTED_SQL = """
SELECT DISTINCT ON (order_id) order_id, year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
  strftime(order_date, '%Y-%m') AS year_month, strftime(order_date, '%d/%m/%Y') AS day_text
FROM purchase_orders
"""


def order_numeric_casts(spark: SparkSession, root: str) -> DataFrame:
    """Quantity as an integer; total rounded half to even and floored, as doubles."""
    return _orders(spark, root, "quantity", "total").select(
        "order_id", F.col("quantity").cast("int").alias("quantity_int"),
        round_half_even("total").alias("total_rounded"), floor_double("total").alias("total_floor"))


ORDER_NUMERIC_CASTS_SQL = """
SELECT DISTINCT ON (order_id) order_id, trunc(quantity)::INTEGER AS quantity_int,
  round_even(total, 0)::DOUBLE AS total_rounded, floor(total)::DOUBLE AS total_floor
FROM purchase_orders
"""


# ---------------------------------------------------------------- bands and classification

def order_vat_size_bands(spark: SparkSession, root: str) -> DataFrame:
    """Unit price with 21% VAT, final price and its size band."""
    o = _orders(spark, root, "unit_price", "total")
    final = F.col("total")
    size = (F.when(final > 800, "Grande").when(final < 300, "Pequeña").otherwise("Mediana"))
    return o.select("order_id", "unit_price", (F.col("unit_price") * F.lit(1.21)).alias("price_with_vat"),
                    final.alias("final_price"), size.alias("size"))


ORDER_VAT_SIZE_BANDS_SQL = """
SELECT DISTINCT ON (order_id) order_id, unit_price, unit_price * 1.21 AS price_with_vat, total AS final_price,
  CASE WHEN total > 800 THEN 'Grande' WHEN total < 300 THEN 'Pequeña' ELSE 'Mediana' END AS size
FROM purchase_orders
"""


def order_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Price class by unit price and sale type by total."""
    o = _orders(spark, root, "unit_price", "total")
    price_class = F.when(F.col("unit_price") > 500, "Alto").otherwise("Bajo")
    sale_type = (F.when(F.col("total") < 500, "Pequeña").when(F.col("total") < 2000, "Mediana")
                 .otherwise("Grande"))
    return o.select("order_id", price_class.alias("price_class"), sale_type.alias("sale_type"))


ORDER_PRICE_BANDS_SQL = """
SELECT DISTINCT ON (order_id) order_id,
  CASE WHEN unit_price > 500 THEN 'Alto' ELSE 'Bajo' END AS price_class,
  CASE WHEN total < 500 THEN 'Pequeña' WHEN total < 2000 THEN 'Mediana' ELSE 'Grande' END AS sale_type
FROM purchase_orders
"""

# Product kinds by the first word of the product text.
PRODUCT_TYPE_WORDS = {
    "Dispositivo": ["laptop", "smartphone", "tablet", "smartwatch"],
    "Perifericos": ["monitor", "teclado", "ratón", "web"],
    "Audio": ["auriculares", "altavoz"],
}
PRODUCT_TYPE_DEFAULT = "Otros"


def product_type_by_first_word(spark: SparkSession, root: str) -> DataFrame:
    """Classify each order's product text by its first word only."""
    label = F.lit(PRODUCT_TYPE_DEFAULT)
    for kind, words in reversed(list(PRODUCT_TYPE_WORDS.items())):
        label = F.when(F.col("_word").isin(words), F.lit(kind)).otherwise(label)
    orders = _orders(spark, root, "product").withColumn("_first", first_word("product"))
    # the first word is normalized once per distinct word, not once per order line
    typed = with_canonical(orders, "_first", "_word", key=lambda c: F.lower(nfc(c)))
    return typed.select("order_id", label.alias("product_type"))


PRODUCT_TYPE_BY_FIRST_WORD_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, product FROM purchase_orders),
w AS (SELECT order_id, lower(regexp_extract(nfc_normalize(product), '^\\s*(\\S+)', 1)) AS word FROM o)
SELECT order_id, CASE
  WHEN word IN ('laptop', 'smartphone', 'tablet', 'smartwatch') THEN 'Dispositivo'
  WHEN word IN ('monitor', 'teclado', 'ratón', 'web') THEN 'Perifericos'
  WHEN word IN ('auriculares', 'altavoz') THEN 'Audio' ELSE 'Otros' END AS product_type
FROM w
"""


# ---------------------------------------------------------------- missing data

def order_fill_constants(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing unit price, discount, quantity and region with fixed defaults."""
    o = _orders(spark, root, "quantity", "unit_price", "discount", "region", "total")
    return cleaning.fill_constants(o, {"unit_price": 500.0, "discount": 0.0, "quantity": 2.0,
                                       "region": "Desconocida"})


ORDER_FILL_CONSTANTS_SQL = """
SELECT DISTINCT ON (order_id) order_id, coalesce(quantity, 2.0) AS quantity,
  coalesce(unit_price, 500.0) AS unit_price, coalesce(discount, 0.0) AS discount,
  coalesce(region, 'Desconocida') AS region, total
FROM purchase_orders
"""


def order_discount_fill_forward(spark: SparkSession, root: str) -> DataFrame:
    """Carry the last known discount forward in order-id order over the whole table."""
    return forward_fill(_orders(spark, root, "discount"), ["discount"], "order_id")


ORDER_DISCOUNT_FILL_FORWARD_SQL = """
SELECT order_id, last_value(discount IGNORE NULLS) OVER (ORDER BY order_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS discount
FROM (SELECT DISTINCT ON (order_id) order_id, discount FROM purchase_orders)
"""


def unit_price_group_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing unit prices with the mean unit price of the same product."""
    o = _orders(spark, root, "product_id", "unit_price")
    return cleaning.fill_group_mean(o, "unit_price", "product_id").select("order_id", "product_id", "unit_price")


UNIT_PRICE_GROUP_MEAN_FILL_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, product_id, unit_price FROM purchase_orders)
SELECT order_id, product_id, coalesce(unit_price, avg(unit_price) OVER (PARTITION BY product_id)) AS unit_price
FROM o
"""


def region_mode_fill(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing regions with the most frequent region (ties to the smallest)."""
    return cleaning.fill_mode(_orders(spark, root, "region"), ["region"])


REGION_MODE_FILL_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, region FROM purchase_orders),
m AS (SELECT region FROM o WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)
SELECT order_id, coalesce(o.region, (SELECT region FROM m)) AS region FROM o
"""


def order_impute_chain(spark: SparkSession, root: str) -> DataFrame:
    """Mode fill, forward fill, rounded mean quantity, product mean price, line total."""
    o = _orders(spark, root, "region", "category", "quantity", "unit_price", "discount", "product_id")
    step1 = cleaning.fill_mode(o, ["region", "category"])
    # The mean below reads the filled rows a second time.
    step2 = materialize(forward_fill(step1, ["quantity", "unit_price", "discount"], "order_id"))
    step3 = cleaning.fill_mean(step2, ["quantity"], rounded=True)
    step4 = cleaning.fill_group_mean(step3, "unit_price", "product_id")
    return step4.select("order_id", "region", "category", "quantity", "unit_price", "discount",
                        (F.col("quantity") * F.col("unit_price")).alias("line_total"))


ORDER_IMPUTE_CHAIN_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, region, category, quantity, unit_price, discount, product_id
           FROM purchase_orders),
mr AS (SELECT region FROM o WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1),
mc AS (SELECT category FROM o WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1),
s2 AS (SELECT order_id, product_id, coalesce(region, (SELECT region FROM mr)) AS region,
         coalesce(category, (SELECT category FROM mc)) AS category,
         last_value(quantity IGNORE NULLS) OVER w AS quantity,
         last_value(unit_price IGNORE NULLS) OVER w AS unit_price,
         last_value(discount IGNORE NULLS) OVER w AS discount
       FROM o WINDOW w AS (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s4 AS (SELECT order_id, region, category,
         coalesce(quantity, round_even((SELECT avg(quantity) FROM s2), 0)) AS quantity,
         coalesce(unit_price, avg(unit_price) OVER (PARTITION BY product_id)) AS unit_price, discount
       FROM s2)
SELECT order_id, region, category, quantity, unit_price, discount, quantity * unit_price AS line_total FROM s4
"""


def drop_incomplete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with no null in any of their columns."""
    # Copies are equal, so the filter comes first and reaches the scan.
    complete = cleaning.drop_incomplete(read_table(spark, root, "purchase_orders"))
    return once_per_key(complete, "order_id", ("total",)).select("order_id", "total")


DROP_INCOMPLETE_ORDERS_SQL = """
SELECT DISTINCT ON (order_id) order_id, total FROM purchase_orders
WHERE shopper_id IS NOT NULL AND seller_id IS NOT NULL AND product_id IS NOT NULL AND product IS NOT NULL
  AND category IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL
  AND region IS NOT NULL AND status IS NOT NULL AND order_date IS NOT NULL AND total IS NOT NULL
  AND ingested_at IS NOT NULL
"""


def inject_order_nulls(spark: SparkSession, root: str, rate: float = 0.2, seed: int = 42,
                       cols: tuple[str, ...] = ("quantity", "unit_price", "discount")) -> DataFrame:
    """Blank a repeatable share of quantity, unit price and discount cells
    (to build inputs for the cleaning jobs)."""
    return cleaning.inject_nulls(_orders(spark, root, *cols), list(cols), "order_id", rate, seed)


# ---------------------------------------------------------------- shoppers

def shoppers_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers per city, with city spellings unified."""
    return _shopper_cities(spark, root).groupBy("city").agg(F.count(F.lit(1)).alias("shoppers"))


SHOPPERS_PER_CITY_SQL = """
SELECT lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))) AS city, count(*) AS shoppers
FROM shoppers GROUP BY 1
"""


def order_city_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders per shopper city; orders without a known shopper form the null city."""
    per_shopper = (_orders(spark, root, "shopper_id").groupBy("shopper_id")
                   .agg(F.count(F.lit(1)).alias("orders")))
    cities = _shopper_cities(spark, root)
    return (per_shopper.join(cities, "shopper_id", "left")
            .groupBy("city").agg(F.sum("orders").alias("orders"))
            .orderBy(F.desc("orders"), F.asc("city")))


ORDER_CITY_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id FROM purchase_orders),
s AS (SELECT shopper_id, lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))) AS city FROM shoppers)
SELECT s.city, count(*) AS orders FROM o LEFT JOIN s USING (shopper_id) GROUP BY s.city
ORDER BY orders DESC, city
"""


def city_big_orders(spark: SparkSession, root: str, city: str = "Barcelona",
                    threshold: float = 1000.0) -> DataFrame:
    """Orders above ``threshold`` by shoppers from ``city``, with the shopper's name."""
    po = read_table(spark, root, "purchase_orders").where(
        (F.col("total") > F.lit(threshold)) & F.col("quantity").isNotNull())
    orders = once_per_key(po, "order_id", ["shopper_id", "total"])
    local = (_shopper_cities(spark, root).where(F.col("city") == F.lit(canonical_text(city)))
             .join(_shoppers(spark, root).select("shopper_id", "name"), "shopper_id"))
    return orders.join(local, "shopper_id").select("order_id", "shopper_id", "name", "total")


CITY_BIG_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, quantity, total FROM purchase_orders)
SELECT o.order_id, o.shopper_id, s.name, o.total FROM o JOIN shoppers s USING (shopper_id)
WHERE o.total > 1000 AND o.quantity IS NOT NULL
  AND lower(trim(regexp_replace(nfc_normalize(s.city), '\\s+', ' ', 'g'))) = 'barcelona'
"""


def shopper_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean spend and order count of every known shopper who ordered."""
    stats = (_orders(spark, root, "shopper_id", "total", where="quantity IS NOT NULL")
             .groupBy("shopper_id").agg(exact_mean("total").alias("avg_spend"), F.count(F.lit(1)).alias("orders")))
    return relational.semi_join(stats, _shoppers(spark, root).select("shopper_id"), "shopper_id")


SHOPPER_ORDER_STATS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, quantity, total FROM purchase_orders)
SELECT shopper_id, sum(total::DECIMAL(38,10))::DOUBLE / count(total) AS avg_spend, count(*) AS orders
FROM o WHERE quantity IS NOT NULL AND shopper_id IN (SELECT shopper_id FROM shoppers) GROUP BY shopper_id
"""


def shoppers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Shoppers whose id appears on no order line."""
    ordered = (read_table(spark, root, "purchase_orders").select("shopper_id")
               .where(F.col("shopper_id").isNotNull()).distinct())
    return relational.anti_join(_shoppers(spark, root).select("shopper_id", "name"), ordered, "shopper_id")


SHOPPERS_WITHOUT_ORDERS_SQL = """
SELECT shopper_id, name FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.shopper_id = s.shopper_id)
"""


def shoppers_with_big_order(spark: SparkSession, root: str, threshold: float = 5000.0) -> DataFrame:
    """Shoppers with at least one order line above ``threshold``, once each."""
    big = (read_table(spark, root, "purchase_orders").where(F.col("total") > F.lit(threshold))
           .select("shopper_id").distinct())
    return relational.semi_join(_shoppers(spark, root).select("shopper_id", "name"), big, "shopper_id")


SHOPPERS_WITH_BIG_ORDER_SQL = """
SELECT shopper_id, name FROM shoppers s
WHERE EXISTS (SELECT 1 FROM purchase_orders o WHERE o.shopper_id = s.shopper_id AND o.total > 5000)
"""


def shoppers_with_many_orders(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Shopper ids (known or not) with more than ``min_orders`` distinct orders."""
    return (_orders(spark, root, "shopper_id", where="shopper_id IS NOT NULL")
            .groupBy("shopper_id").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") > F.lit(min_orders)))


SHOPPERS_WITH_MANY_ORDERS_SQL = """
SELECT shopper_id, count(DISTINCT order_id) AS orders FROM purchase_orders
WHERE shopper_id IS NOT NULL GROUP BY shopper_id HAVING count(DISTINCT order_id) > 20
"""


def shopper_orders_nested(spark: SparkSession, root: str) -> DataFrame:
    """Each shopper with an array of their orders (empty when none), by order id.

    Orders are grouped into arrays map-side first, then merged per shopper.
    """
    orders = _orders(spark, root, "shopper_id", "order_date", "total", where="shopper_id IS NOT NULL")
    lists = orders.groupBy("shopper_id").agg(
        F.array_sort(F.collect_list(F.struct("order_id", "order_date", "total"))).alias("orders"))
    return (_shoppers(spark, root).select("shopper_id", "name").join(lists, "shopper_id", "left")
            .withColumn("orders", F.coalesce(
                "orders", F.array().cast("array<struct<order_id:bigint,order_date:date,total:double>>"))))


SHOPPER_ORDERS_NESTED_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, order_date, total FROM purchase_orders),
l AS (SELECT shopper_id, list({'order_id': order_id, 'order_date': order_date, 'total': total} ORDER BY order_id) AS orders
      FROM o WHERE shopper_id IS NOT NULL GROUP BY shopper_id)
SELECT s.shopper_id, s.name, coalesce(l.orders, []) AS orders FROM shoppers s LEFT JOIN l USING (shopper_id)
"""


def order_shopper_right_join(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper with each of their orders; shoppers without orders get one null row.

    An inner join, whose busiest shopper adaptive execution can split, and the
    shoppers without orders.
    """
    orders = _orders(spark, root, "shopper_id", "total", where="shopper_id IS NOT NULL")
    shoppers = _shoppers(spark, root).select("shopper_id")
    matched = orders.join(shoppers, "shopper_id").select("shopper_id", "order_id", "total")
    ordered = read_table(spark, root, "purchase_orders").select("shopper_id").distinct()
    return matched.unionByName(relational.anti_join(shoppers, ordered, "shopper_id"), allowMissingColumns=True)


ORDER_SHOPPER_RIGHT_JOIN_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, total FROM purchase_orders)
SELECT s.shopper_id, o.order_id, o.total FROM o RIGHT JOIN shoppers s ON o.shopper_id = s.shopper_id
"""


def shopper_text_search(spark: SparkSession, root: str,
                        terms: tuple[str, ...] = ("EXAMPLE.ORG", "ÁLVARO", "CÁDIZ")) -> DataFrame:
    """Shoppers whose upper-cased name, email or city contains any term."""
    hits = [F.coalesce(F.upper(F.col(c)).contains(F.lit(t)), F.lit(False))
            for c in ("name", "email", "city") for t in terms]
    return _shoppers(spark, root).where(reduce(lambda a, b: a | b, hits)).select("shopper_id")


SHOPPER_TEXT_SEARCH_SQL = """
SELECT shopper_id FROM shoppers WHERE
  contains(upper(name), 'EXAMPLE.ORG') OR contains(upper(name), 'ÁLVARO') OR contains(upper(name), 'CÁDIZ') OR
  contains(upper(email), 'EXAMPLE.ORG') OR contains(upper(email), 'ÁLVARO') OR contains(upper(email), 'CÁDIZ') OR
  contains(upper(city), 'EXAMPLE.ORG') OR contains(upper(city), 'ÁLVARO') OR contains(upper(city), 'CÁDIZ')
"""


def catalogue_city_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and mean sale per shopper city, largest revenue first."""
    per_shopper = (_orders(spark, root, "shopper_id", "quantity", "total").groupBy("shopper_id")
                   .agg(exact_sum("total").alias("sales"), F.sum("quantity").alias("units"), F.count("total").alias("n")))
    cities = _shopper_cities(spark, root)
    per_city = (per_shopper.join(cities, "shopper_id").groupBy("city")
                .agg(exact_sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("n").alias("n")))
    return (per_city.select("city", F.col("sales").alias("total_sales"), "units", (F.col("sales") / F.col("n")).alias("avg_sale"))
            .orderBy(F.desc("total_sales")))


CATALOGUE_CITY_SALES_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, shopper_id, quantity, total FROM purchase_orders),
s AS (SELECT shopper_id, lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))) AS city FROM shoppers)
SELECT s.city, sum(o.total::DECIMAL(38,10))::DOUBLE AS total_sales, sum(o.quantity) AS units,
       sum(o.total::DECIMAL(38,10))::DOUBLE / count(o.total) AS avg_sale
FROM o JOIN s USING (shopper_id) GROUP BY s.city ORDER BY total_sales DESC
"""


# ---------------------------------------------------------------- whole jobs

# The four order states.  Typed status text matches a state when it is equal
# ignoring case, surrounding spaces and repeated inner spaces.  The states are
# plain ASCII words, and Unicode normalization cannot turn other characters
# into these letters, so matching runs without a Python round trip.
ORDER_STATES = ["Pendiente", "Enviado", "Completado", "Cancelado"]


def canonical_status(col):
    """The order state a typed status names, or null when it names none."""
    key = F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
    label = F.lit(None).cast("string")
    for state in reversed(ORDER_STATES):
        label = F.when(key == F.lit(state.lower()), F.lit(state)).otherwise(label)
    return label


def ingest_orders(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Read order files with the declared schema, validate, and write one
    table partitioned into ``kind=clean`` and ``kind=quarantine`` in a single
    pass; returns the clean rows."""
    from tesela.sources.schemas import SCHEMAS
    lines = spark.read.schema(SCHEMAS["purchase_orders"]).parquet(source)
    # Lines without an id are no copies of each other.
    known = once_per_key(lines.where("order_id IS NOT NULL"), "order_id")
    one = known.unionByName(lines.where("order_id IS NULL")).withColumn("_status", canonical_status(F.col("status")))
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
              .when(F.col("product_id").isNull(), F.lit("missing product_id"))
              .when(F.col("order_date").isNull(), F.lit("missing order_date"))
              .when(F.col("total").isNull(), F.lit("missing total"))
              .when(F.col("_status").isNull(), F.lit("unknown status")))
    checked = (one.withColumn("reason", reason)
               .withColumn("status", F.when(F.col("reason").isNull(), F.col("_status")).otherwise(F.col("status")))
               .withColumn("kind", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))))
    checked.select(*ORDER_COLUMNS, "reason", "kind").write.mode("errorifexists").partitionBy("kind").parquet(out)
    return spark.read.schema(SCHEMAS["purchase_orders"]).parquet(f"{out}/kind=clean")


def order_ingest_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole intake job over the loaded order lines."""
    from tesela.session import scratch_path
    from tesela.sources.tables import table_path
    return ingest_orders(spark, table_path(root, "purchase_orders"), out or scratch_path(spark, "order_intake"))


ORDER_INGEST_VALIDATE_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM purchase_orders),
s AS (SELECT *, CASE lower(trim(regexp_replace(status, '\\s+', ' ', 'g')))
    WHEN 'pendiente' THEN 'Pendiente' WHEN 'enviado' THEN 'Enviado'
    WHEN 'completado' THEN 'Completado' WHEN 'cancelado' THEN 'Cancelado' END AS st FROM o)
SELECT order_id, shopper_id, seller_id, product_id, product, category, quantity, unit_price, discount, region,
       st AS status, order_date, total, ingested_at
FROM s WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND total IS NOT NULL
  AND st IS NOT NULL
"""

def age_band(age):
    """Joven below 30, Adulto from 30 to 60 inclusive, otherwise (and when missing) Senior."""
    return (F.when(age < 30, F.lit("Joven")).when((age >= 30) & (age <= 60), F.lit("Adulto"))
            .otherwise(F.lit("Senior")))


def clean_shoppers(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Fill age with the mean and points with 0, band ages, flag shoppers with
    orders (orders without a quantity are dropped first)."""
    filled = cleaning.fill_mean(shoppers, ["age"]).withColumn(
        "loyalty_points", F.coalesce(F.col("loyalty_points"), F.lit(0.0)))
    buyers = orders.where(F.col("quantity").isNotNull()).select("shopper_id").distinct()
    flagged = filled.join(buyers.withColumn("_has", F.lit(True)), "shopper_id", "left")
    return flagged.select("shopper_id", "age", "loyalty_points", age_band(F.col("age")).alias("age_band"),
                          F.when(F.col("_has"), F.lit("sí")).otherwise(F.lit("no")).alias("has_orders"))


def shopper_cleaning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole customer-cleaning job; writes the clean shopper table."""
    from tesela.session import scratch_path
    out = out or scratch_path(spark, "shopper_cleaning")
    clean_shoppers(_shoppers(spark, root), read_table(spark, root, "purchase_orders")) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


SHOPPER_CLEANING_SQL = """
WITH a AS (SELECT coalesce(age, (SELECT avg(age) FROM shoppers)) AS age, * EXCLUDE (age) FROM shoppers),
b AS (SELECT DISTINCT shopper_id FROM purchase_orders WHERE quantity IS NOT NULL)
SELECT a.shopper_id, a.age, coalesce(a.loyalty_points, 0.0) AS loyalty_points,
  CASE WHEN a.age < 30 THEN 'Joven' WHEN a.age >= 30 AND a.age <= 60 THEN 'Adulto' ELSE 'Senior' END AS age_band,
  CASE WHEN b.shopper_id IS NOT NULL THEN 'sí' ELSE 'no' END AS has_orders
FROM a LEFT JOIN b USING (shopper_id)
"""


def append_by_name(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``target`` matching columns by name.

    Batch columns are cast to the target's types (date text is parsed as
    ``yyyy-MM-dd``); columns the batch lacks are null; nothing is merged.
    """
    types = {f.name: f.dataType for f in target.schema.fields}
    cast = batch.select(*[
        (F.to_date(F.col(c), "yyyy-MM-dd") if types[c].simpleString() == "date" and
         batch.schema[c].dataType.simpleString() == "string" else F.col(c).cast(types[c])).alias(c)
        for c in batch.columns])
    return target.unionByName(cast, allowMissingColumns=True)


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per order state, with typed status text unified; text
    that names no state forms the null group."""
    o = _orders(spark, root, "status", "total").withColumn("status", canonical_status(F.col("status")))
    return o.groupBy("status").agg(F.count(F.lit(1)).alias("orders"), exact_sum("total").alias("revenue"))


ORDER_STATUS_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, status, total FROM purchase_orders)
SELECT CASE lower(trim(regexp_replace(status, '\\s+', ' ', 'g')))
    WHEN 'pendiente' THEN 'Pendiente' WHEN 'enviado' THEN 'Enviado'
    WHEN 'completado' THEN 'Completado' WHEN 'cancelado' THEN 'Cancelado' END AS status,
  count(*) AS orders, sum(total::DECIMAL(38,10))::DOUBLE AS revenue
FROM o GROUP BY 1
"""
