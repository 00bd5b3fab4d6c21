"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.session import scratch_path


def narrow(df: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that no other column can clash with those an operator adds."""
    return df.select(*[df[c] for c in columns])


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it from there.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def lean_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each job as soon as it has ended.

    For operators that write several tables in turn, whose shuffles would
    otherwise stay on the executors' disks together.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def fold(doc_id: Column, parts: int) -> Column:
    """The part of a document in a fixed split: the CRC-32 of its id as text, modulo ``parts``.

    A missing id counts as empty text.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of ``key``.

    The choice depends on nothing but the keys, so it is the same in every run
    and however the table is partitioned.  A class with fewer rows comes whole.
    Rows without a label are left out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    sizes = labelled.groupBy(F.col(label).alias("_class")).agg(F.count("*").alias("_size"))
    share = (F.xxhash64(F.lit("class sample"), F.col(key)) / F.lit(2.0**64)) + 0.5
    joined = labelled.join(sizes, F.col(label) == F.col("_class"))
    return joined.where(share * F.col("_size") < per_class).drop("_class", "_size")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Whole texts and labels (text, label) of about ``per_class`` documents of each class.

    Documents without text or label are left out.  The keys of the sample are
    few, whatever the tables' size, so they are broadcast.
    """
    chosen = class_sample(labels.select(labels[key].alias("_key"), labels[label].alias("label")), "label", "_key", per_class)
    return docs.join(F.broadcast(chosen), docs[key] == F.col("_key")).where(docs[text].isNotNull()).select(
        docs[text].alias("text"), "label")
