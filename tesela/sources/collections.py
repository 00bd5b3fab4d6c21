"""Loads of several collections of JSON array files at once.

Each collection becomes one table and is replaced as a whole.  A load writes
new folders only and ends by naming them in a catalogue of its own, so readers
see the collections of the last complete load, and a load that breaks off, or
runs twice, changes nothing or gives the same tables again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.session import materialize
from tesela.sources.json_files import existing_paths
from tesela.sources.schemas import SCHEMAS, schema_of
from tesela.streaming.versioned import VersionedTable

REPORT = "collection STRING, path STRING, status STRING, reason STRING, documents BIGINT"


def _parsed(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """One row for each file: path, and its documents, or null if it does not parse as a whole."""
    # Files are read as single values, so that a broken one adds none of its documents.
    texts = spark.read.text(list(paths), wholetext=True).select(F.col("_metadata.file_path").alias("file"), F.trim("value").alias("text"))
    kind = f"array<{schema_of(name).simpleString()}>"
    documents = F.from_json("text", kind, {"mode": "PERMISSIVE"})
    # A cut-off array still yields its complete documents; only a valid text has a JSON length.
    whole = F.json_array_length("text").isNotNull()
    return texts.select("file", F.when(whole, documents).alias("documents"))


def load_collections(spark: SparkSession, paths: Mapping[str, Sequence[str]], out: str) -> DataFrame:
    """Load each collection from its JSON array files and replace its table below ``out``.

    Collections are named like the declared schemas.  Returns the report, one
    row for each path that was listed: its status is loaded, empty, missing or
    malformed.  A file that is missing or malformed adds no rows and stops
    neither the other files nor the other collections.
    """
    reports = []
    for name, own in paths.items():
        present, missing = existing_paths(spark, own)
        reports.append(spark.createDataFrame([(name, p, "missing", "no such file", 0) for p in missing], REPORT))
        version = VersionedTable(spark, f"{out}/{name}")
        number = max(version.versions(), default=-1) + 1
        if not present:
            version.write(spark.createDataFrame([], schema_of(name)), number)
            continue
        # Each listed path stands for the files in it.
        parsed = materialize(reduce(DataFrame.unionByName, [_parsed(spark, [p], name).withColumn("path", F.lit(p)) for p in present]))
        version.write(parsed.select(F.inline("documents")), number)
        size = F.coalesce(F.sum(F.size("documents")), F.lit(0)).cast("bigint")
        broken = F.count_if(F.col("documents").isNull()) > 0
        status = F.when(broken, "malformed").when(size == 0, "empty").otherwise("loaded")
        reports.append(parsed.groupBy("path").agg(status.alias("status"), F.when(broken, "not a complete JSON array").alias("reason"),
                                                  size.alias("documents")).withColumn("collection", F.lit(name)))
    return materialize(reduce(DataFrame.unionByName, reports))


def collection(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A collection as the last load left it."""
    latest = VersionedTable(spark, f"{out}/{name}").latest()
    return latest if latest is not None else spark.createDataFrame([], SCHEMAS[name])


def load_summary(spark: SparkSession, report: DataFrame, out: str) -> DataFrame:
    """One row per collection: its rows as stored, and how many listed paths were missing, malformed or empty."""
    names = [r.collection for r in report.select("collection").distinct().collect()]
    stored = reduce(DataFrame.unionByName, [
        collection(spark, out, name).agg(F.count("*").alias("documents")).withColumn("collection", F.lit(name)) for name in names])
    paths = report.groupBy("collection").agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("missing", "malformed", "empty")])
    return stored.join(paths, "collection").select("collection", "documents", "missing", "malformed", "empty")
