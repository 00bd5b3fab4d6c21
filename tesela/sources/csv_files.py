"""CSV folders: write with doubled quotes and empty cells for nulls, read back
with a declared schema (failing on bad values) or with inferred types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Options shared by reader and writer: a quote inside a value is doubled
# ("") as spreadsheets do, rather than backslash-escaped.
QUOTING = {"quote": '"', "escape": '"'}

# On read, only an unquoted empty cell is null; a quoted "" stays an empty
# string (Spark's default null marker "" would turn both into null).
READ_NULLS = {"nullValue": None}

# Full precision for timestamps; Spark's default text form drops microseconds.
TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV part files.

    Values are written verbatim: leading and trailing spaces are kept (the
    writer trims them by default), nulls become empty cells and empty strings
    a quoted ``""``.  Values may hold line breaks, so a file is read by one
    task; RECORDS_PER_FILE keeps files small enough for that.  ``mode="overwrite"`` replaces earlier output at ``path``.
    """
    (df.write.mode(mode)
     .option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("header", header)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .options(**QUOTING, **TIMESTAMP_FORMATS)
     .csv(path))


def read_csv_declared(spark: SparkSession, path: str, schema: StructType | str,
                      header: bool = True) -> DataFrame:
    """Read a CSV folder with a declared schema; a value that does not parse
    into its column's type raises an error instead of becoming null."""
    return (spark.read.schema(schema)
            .option("header", header)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .options(**QUOTING, **TIMESTAMP_FORMATS, **READ_NULLS)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a CSV folder letting Spark infer column types (one extra pass)."""
    return (spark.read.option("header", header)
            .option("inferSchema", True)
            .option("multiLine", True)
            .options(**QUOTING, **TIMESTAMP_FORMATS, **READ_NULLS)
            .csv(path))


def cast_like(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` cast to its types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_roundtrip(spark: SparkSession, df: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Write ``df`` as CSV with a header to a new ``folder`` and read it back.

    The declared-schema read must equal ``df`` row for row (copies counted),
    and an inferred-type read must hold the same values once cast to the
    declared types; otherwise ``ValueError`` is raised.  Returns the
    declared-schema read.  ``df`` is computed once: what it holds is summed up
    while it is written.
    """
    written = Observation()
    write_csv(df.observe(written, *summary(df)), folder, header=True)
    want = tuple(written.get[name] for name in ("n", "a", "b"))
    declared = read_csv_declared(spark, folder, schema)
    inferred = cast_like(read_csv_inferred(spark, folder), schema)
    for label, back in (("declared", declared), ("inferred", inferred)):
        if fingerprint(back) != want:
            raise ValueError(f"CSV round trip with {label} types changed rows in {folder}")
    return declared


def summary(df: DataFrame) -> list[Column]:
    """Aggregates that tell tables apart in any row order: row count and two independent 64-bit hash sums."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    cols += [c.isNull() for c in cols]  # the hash skips nulls, so their places are hashed too
    sums = [F.sum(F.xxhash64(F.lit(seed), *cols).cast("decimal(38,0)")).alias(seed) for seed in ("a", "b")]
    return [F.count(F.lit(1)).alias("n"), *sums]


def fingerprint(df: DataFrame) -> tuple:
    """The ``summary`` of a table's rows.  Equal tables give equal fingerprints; one
    pass with a map-side aggregate, no shuffle of the rows themselves."""
    return tuple(df.agg(*summary(df)).first())
