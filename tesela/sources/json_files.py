"""JSON array files: each file holds one array of documents.

Files are read in parallel (one task per file).  A listed file that does not
exist, or that does not parse, is reported and skipped instead of failing
the load; an empty array simply adds no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tesela.session import materialize

CORRUPT = "_corrupt_record"


def existing_paths(spark: SparkSession, paths: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split ``paths`` into (present, missing) using the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present, missing = [], []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        (present if hp.getFileSystem(conf).exists(hp) else missing).append(p)
    return present, missing


def load_json_arrays(spark: SparkSession, paths: Sequence[str], schema: StructType | str
                     ) -> tuple[DataFrame, DataFrame]:
    """Load documents from JSON array files with a declared schema.

    Returns ``(documents, report)``; the report has one row per skipped file
    with ``path`` and ``problem`` ("missing" or "malformed").
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    present, missing = existing_paths(spark, paths)
    report_schema = StructType([StructField("path", StringType()), StructField("problem", StringType())])
    missing_rows = spark.createDataFrame([(p, "missing") for p in missing], report_schema)
    if not present:
        return spark.createDataFrame([], schema), missing_rows
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType())])
    raw = (spark.read.schema(with_corrupt).option("multiLine", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).json(list(present))
           .withColumn("_file", F.input_file_name()))
    # Cut lineage after one parse so the corrupt-record column can be queried
    # on its own and the files are not parsed twice.
    raw = materialize(raw)
    bad_files = raw.where(F.col(CORRUPT).isNotNull()).select("_file").distinct()
    docs = (raw.join(bad_files, "_file", "left_anti").where(F.col(CORRUPT).isNull())
            .select(*[f.name for f in schema.fields]))
    report = missing_rows.unionByName(
        bad_files.select(F.col("_file").alias("path"), F.lit("malformed").alias("problem")))
    return docs, report
