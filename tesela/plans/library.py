"""Lending-library jobs over ``books``, ``students`` and ``loans``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.functions.dates import parse_loose_date
from tesela.functions.numeric import exact_mean
from tesela.functions.text import with_canonical
from tesela.operators import aggregates
from tesela.operators.relational import once_per_key
from tesela.operators.scan import prefix_scan
from tesela.session import materialize, scratch_path
from tesela.sources.schemas import SCHEMAS, schema_of
from tesela.sources.tables import read_table, table_path


def _declared(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def ordered_values(value: str, order: str) -> Column:
    """All values of a group, repeats kept, ordered by ``order``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(order), F.col(value)))), lambda s: s[value])


def library_loan_detail(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole library job: each loan with its student's name and degree and the
    book's title, written as a table; loans with a missing or unknown
    reference drop out."""
    loans = _declared(spark, root, "loans").select("loan_id", "book_id", "student_id", "loan_date",
                                                    "due_date", "status")
    students = _declared(spark, root, "students").select(
        "student_id", F.col("name").alias("student_name"), "degree")
    books = _declared(spark, root, "books").select("book_id", F.col("title").alias("book_title"))
    detail = (loans.join(students, "student_id").join(books, "book_id")
              .select("loan_id", "student_name", "book_title", "loan_date", "due_date", "status", "degree"))
    out = out or scratch_path(spark, "library_loan_detail")
    detail.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LIBRARY_LOAN_DETAIL_SQL = """
SELECT l.loan_id, s.name AS student_name, b.title AS book_title, l.loan_date, l.due_date, l.status, s.degree
FROM loans l JOIN students s ON s.student_id = l.student_id JOIN books b ON b.book_id = l.book_id
"""


def library_genre_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per genre of available books: count, stock, mean price and titles by book id."""
    books = read_table(spark, root, "books").where(F.col("available"))
    return (books.groupBy("genre")
            .agg(F.count(F.lit(1)).alias("total_books"), F.sum("stock").alias("total_stock"),
                 exact_mean("price").alias("avg_price"), ordered_values("title", "book_id").alias("titles"))
            .orderBy(F.desc("total_books"), F.asc("genre")))


LIBRARY_GENRE_SUMMARY_SQL = """
SELECT genre, count(*) AS total_books, sum(stock) AS total_stock,
       sum(price::DECIMAL(38,10))::DOUBLE / count(price) AS avg_price, list(title ORDER BY book_id) AS titles
FROM books WHERE available GROUP BY genre ORDER BY total_books DESC, genre
"""

PRICE_BOUNDS = [0, 10, 20, 30, 50]
PRICE_DEFAULT_BUCKET = "+50"


def library_price_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Books per price bucket [0,10) [10,20) [20,30) [30,50), the rest in '+50'."""
    return aggregates.bucket_counts(read_table(spark, root, "books"), "price", PRICE_BOUNDS,
                                    PRICE_DEFAULT_BUCKET,
                                    {"books": F.count(F.lit(1)), "avg_price": exact_mean("price")})


LIBRARY_PRICE_BUCKETS_SQL = """
SELECT CASE WHEN price >= 0 AND price < 10 THEN '0' WHEN price >= 10 AND price < 20 THEN '10'
            WHEN price >= 20 AND price < 30 THEN '20' WHEN price >= 30 AND price < 50 THEN '30' ELSE '+50' END AS bucket,
       count(*) AS books, sum(price::DECIMAL(38,10))::DOUBLE / count(price) AS avg_price
FROM books GROUP BY 1
"""


def library_students_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per unified city: students, mean age rounded half to even, distinct degrees and names."""
    students = read_table(spark, root, "students").withColumnRenamed("city", "_raw_city")
    return (with_canonical(students, "_raw_city", "city").groupBy("city")
            .agg(F.count(F.lit(1)).alias("total_students"),
                 F.bround(F.avg("age"), 0).cast("double").alias("avg_age"),
                 F.sort_array(F.collect_set("degree")).alias("degrees"),
                 F.sort_array(F.collect_set("name")).alias("names")))


LIBRARY_STUDENTS_BY_CITY_SQL = """
SELECT lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))) AS city, count(*) AS total_students,
       round_even(avg(age), 0)::DOUBLE AS avg_age, list_sort(list_distinct(list(degree))) AS degrees,
       list_sort(list_distinct(list(name))) AS names
FROM students GROUP BY 1
"""


def library_old_book_discount(spark: SparkSession, root: str, year: int = 2000, discount: int = 10) -> DataFrame:
    """A discount field on books published before ``year``; null on the others."""
    return read_table(spark, root, "books").select(
        "book_id", F.when(F.col("pub_year") < F.lit(year), F.lit(discount).cast("bigint")).alias("discount"))


LIBRARY_OLD_BOOK_DISCOUNT_SQL = """
SELECT book_id, CASE WHEN pub_year < 2000 THEN 10::BIGINT END AS discount FROM books
"""


def _first_key(df: DataFrame, pred: Column, key: str) -> Column:
    """Smallest ``key`` among rows matching ``pred``, as a scalar subquery."""
    return df.where(pred).agg(F.min(key)).scalar()


def library_stock_update_first(spark: SparkSession, root: str, title: str | None = None,
                               stock_value: int = 5) -> DataFrame:
    """Set the stock of the first book (smallest id) with ``title``; at most one row changes.

    Without ``title``, the title of the book with the smallest id is used.
    """
    books = read_table(spark, root, "books")
    wanted = F.lit(title) if title is not None else books.agg(F.min_by("title", "book_id")).scalar()
    target = _first_key(books, F.col("title") == wanted, "book_id")
    return books.select("book_id", F.when(F.col("book_id") == target, F.lit(stock_value).cast("bigint"))
                        .otherwise(F.col("stock")).alias("stock"))


LIBRARY_STOCK_UPDATE_FIRST_SQL = """
WITH t AS (SELECT min(book_id) AS id FROM books WHERE title = (SELECT min_by(title, book_id) FROM books))
SELECT book_id, CASE WHEN book_id = (SELECT id FROM t) THEN 5 ELSE stock END AS stock FROM books
"""


def library_find_first_book(spark: SparkSession, root: str, title: str | None = None) -> DataFrame:
    """The book with the smallest id among those titled ``title``, or no row.

    Without ``title``, the title of the book with the largest id is used.
    """
    books = read_table(spark, root, "books")
    wanted = F.lit(title) if title is not None else books.agg(F.max_by("title", "book_id")).scalar()
    return (books.where(F.col("title") == wanted).orderBy("book_id").limit(1)
            .select("book_id", "title", "author"))


LIBRARY_FIND_FIRST_BOOK_SQL = """
SELECT book_id, title, author FROM books WHERE title = (SELECT max_by(title, book_id) FROM books)
ORDER BY book_id LIMIT 1
"""


def loan_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per loan status: loans, loans still out (no return date), total and mean fine."""
    return (read_table(spark, root, "loans").groupBy("status")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_if(F.col("returned_date").isNull()).alias("open_loans"),
                 F.sum("fine").alias("total_fine"), F.avg("fine").alias("avg_fine")))


LOAN_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS loans, count(*) FILTER (WHERE returned_date IS NULL) AS open_loans,
       sum(fine) AS total_fine, avg(fine) AS avg_fine
FROM loans GROUP BY status
"""


def loan_overdue_report(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Loans due before ``as_of`` (today when None) and not returned, per degree of the student.

    Loans without a known student make up the row with a null degree.
    """
    day = F.lit(as_of).cast("date") if as_of else F.current_date()
    late = read_table(spark, root, "loans").where(
        F.col("returned_date").isNull() & (F.expr("try_to_date(due_date, 'yyyy-MM-dd')") < day))
    # Loans are counted per student first, so a student with very many takes one row in the join.
    counted = late.groupBy("student_id").agg(F.count("*").alias("loans"), F.sum("fine").alias("fines"))
    students = read_table(spark, root, "students").select("student_id", "degree")
    return counted.join(students, "student_id", "left").groupBy("degree").agg(
        F.sum("loans").alias("overdue_loans"), F.sum("fines").alias("total_fine"))


LOAN_OVERDUE_REPORT_SQL = """
SELECT degree, count(*) AS overdue_loans, sum(fine)::BIGINT AS total_fine
FROM loans LEFT JOIN students USING (student_id)
WHERE returned_date IS NULL AND TRY_CAST(due_date AS DATE) < DATE '2024-12-31' GROUP BY degree
"""


def merge_categories(categories: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply updates, one row per update_id, to the categories; returns the next ones and a report.

    An update sets the location of its category.  A category that does not
    exist yet is created with the update's name and description and no books.
    The report has one row: updates, matched, modified and inserted.
    """
    order = F.col("update_id")
    last = updates.groupBy("category_id").agg(
        F.count("*").alias("_updates"), F.max_by(F.struct("location"), order).alias("_last"),
        F.min_by(F.struct("name", "description"), order).alias("_first"))
    stored = categories.select(F.col("category_id").alias("_id"), "name", "description", F.col("location").alias("_location"),
                               "book_count", F.lit(True).alias("_stored"))
    both = stored.join(last, F.col("_id").eqNullSafe(F.col("category_id")), "full_outer")
    is_new = F.col("_stored").isNull()
    merged = both.select(
        F.coalesce("_id", "category_id").alias("category_id"),
        *[F.when(is_new, F.col(f"_first.{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "description")],
        F.when(F.col("_last").isNotNull(), F.col("_last.location")).otherwise(F.col("_location")).alias("location"),
        F.when(is_new, F.lit(0).cast("bigint")).otherwise(F.col("book_count")).alias("book_count"))

    # An update modifies its category if the location differs from what the one before left.
    start = categories.select(F.lit(None).cast("bigint").alias("update_id"), "category_id", "location", F.lit(True).alias("_start"))
    moves = updates.select("update_id", "category_id", "location").unionByName(start, allowMissingColumns=True)
    moves = moves.withColumns({"_at": F.struct("update_id", "category_id"), "_is": F.struct("location")})
    seen = prefix_scan(moves, "_is", "last", "_at", "_was", by=["category_id"], inclusive=False).where("_start IS NULL")
    found = F.col("_was").isNotNull()
    report = seen.agg(F.count("*").alias("updates"), F.count_if(found).alias("matched"),
                      F.count_if(found & ~F.col("_was.location").eqNullSafe(F.col("location"))).alias("modified"),
                      F.count_if(~found).alias("inserted"))
    return merged, report


def catalogue_category_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the library's categories; writes the next categories and a report of what the updates did."""
    updates = materialize(once_per_key(read_table(spark, root, "category_updates"), "update_id"))
    merged, report = merge_categories(read_table(spark, root, "categories"), updates)
    out = out or scratch_path(spark, "categories")
    report.write.parquet(f"{out}/report")
    merged.write.parquet(f"{out}/categories")
    return spark.read.schema(SCHEMAS["categories"]).parquet(f"{out}/categories")


CATALOGUE_CATEGORY_UPSERT_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM category_updates),
l AS (SELECT category_id, arg_max_null(location, update_id) AS location, arg_min_null(name, update_id) AS name,
             arg_min_null(description, update_id) AS description FROM u GROUP BY category_id)
SELECT category_id, c.name, c.description, CASE WHEN l.category_id IS NULL THEN c.location ELSE l.location END AS location, c.book_count
FROM categories c LEFT JOIN l USING (category_id)
UNION ALL SELECT category_id, name, description, location, 0 FROM l WHERE category_id NOT IN (SELECT category_id FROM categories)
"""


def library_copies_needed(spark: SparkSession, root: str) -> DataFrame:
    """For every book the most copies out on one day, and how many the stock falls short of that.

    Loans are counted per book and day on which they begin or end, and a
    chunked running sum of these changes gives the number out, so a book that is
    lent all the time spreads over many tasks.
    """
    loans = read_table(spark, root, "loans").where("book_id IS NOT NULL")
    begin, end = parse_loose_date("loan_date"), parse_loose_date("returned_date")
    dated = loans.select("book_id", begin.alias("begin"), end.alias("end"), "returned_date").where(
        F.col("begin").isNotNull() & (F.col("returned_date").isNull() | (F.col("end") > F.col("begin"))))
    edges = F.array(F.struct(F.col("begin").alias("day"), F.lit(1).alias("change")),
                    F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))
    changes = dated.select("book_id", F.inline(edges)).where("day IS NOT NULL").groupBy("book_id", "day").agg(
        F.sum("change").alias("change"))
    out = prefix_scan(changes, "change", "sum", "day", "out", by=["book_id"]).where("out > 0")
    # Of days with equally many, the first.
    peaks = out.groupBy("book_id").agg(F.max("out").alias("peak"), F.max_by("day", F.struct("out", -F.unix_date("day"))).alias("peak_date"))
    peak = F.coalesce("peak", F.lit(0)).cast("bigint")
    return read_table(spark, root, "books").select("book_id", "stock").join(peaks, "book_id", "left").select(
        "book_id", peak.alias("peak_loans"), "peak_date", "stock", F.greatest(peak - F.col("stock"), F.lit(0)).cast("bigint").alias("missing_copies"))


LIBRARY_COPIES_NEEDED_SQL = """
WITH l AS (SELECT book_id, try_strptime(loan_date, '%Y-%m-%d')::DATE AS b, try_strptime(returned_date, '%Y-%m-%d')::DATE AS e,
                  returned_date FROM loans WHERE book_id IS NOT NULL),
ok AS (SELECT * FROM l WHERE b IS NOT NULL AND (returned_date IS NULL OR e > b)),
d AS (SELECT book_id, b AS day, 1 AS c FROM ok UNION ALL SELECT book_id, e, -1 FROM ok WHERE e IS NOT NULL),
n AS (SELECT book_id, day, sum(sum(c)) OVER (PARTITION BY book_id ORDER BY day) AS out FROM d GROUP BY book_id, day),
p AS (SELECT DISTINCT ON (book_id) book_id, out, day FROM n WHERE out > 0 ORDER BY book_id, out DESC, day)
SELECT b.book_id, coalesce(p.out, 0)::BIGINT AS peak_loans, p.day AS peak_date, b.stock,
       greatest(coalesce(p.out, 0) - b.stock, 0)::BIGINT AS missing_copies FROM books b LEFT JOIN p USING (book_id)
"""
